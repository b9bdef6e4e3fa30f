"""The auxiliary imputation as one composite operator.

Weekly auxiliary panel -> grid -> coverage -> nearest neighbour -> ratio ->
neighbour fill -> interpolation and edge fill -> trailing mean. The grid and
every later step are region × week sized; all windows partition by region.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.operators import fill, geo, grid
from panelcast.operators.joins import shuffled


@dataclass
class AuxImputation:
    """Intermediate tables of one imputation, for queries that expose a step."""

    ratios: DataFrame
    filled: DataFrame
    result: DataFrame


def impute_aux(panel: DataFrame, weeks: DataFrame, neighbors: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> AuxImputation:
    """Dense, gap-free (county, week_start, aux_price, aux_smooth) from the weekly panel.

    ``weeks`` is the grid of every region (county, week_start), without gaps; ``neighbors`` the
    nearest-neighbour table of the located listed regions, computed once by the caller and usually
    stored. Coverage and ratios come from the observed rows, so the grid is joined with them only once.
    """
    spans = weeks.groupBy("county").agg(F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"), F.count("*").alias("grid_weeks"))
    inside = panel.where("price is not null").join(shuffled(spans), "county").where(F.col("week_start").between(F.col("first_week"), F.col("last_week")))
    observed = inside.select("county", "week_start", F.col("price").alias("aux_price"))
    present = observed.groupBy("county").agg(F.count("*").alias("present"))
    cover = grid.sparse_regions(spans.join(shuffled(present), "county", "left").select("county", "grid_weeks", (F.col("grid_weeks") - F.coalesce("present", F.lit(0))).alias("missing")), cfg)
    ratios = geo.neighbor_ratio(observed, neighbors, cfg)
    filled = geo.neighbor_fill(grid.densify(weeks, panel), cover, ratios, observed)
    gap_free = fill.fill_gaps(filled.select("county", "week_start", "aux_price"))
    smooth = fill.trailing_mean(gap_free, weeks=cfg.smooth_weeks)
    return AuxImputation(ratios, filled, smooth.select("county", "week_start", "aux_price", "aux_smooth"))
