"""One forecasting run: the stages of the method, each built once and reused.

``PanelRun`` holds the input tables, the configuration and a ``TableStore``.
Stages that a job persists (weekly panels, merged panel, dense auxiliary
panel, feature table) are written to the store and read back, so later stages
start from stored files rather than from the full lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.operators import features as feat
from panelcast.operators import forecast, geo, grid, impute, prepare, recent, revisions
from panelcast.operators.joins import shuffled
from panelcast.sources import PanelInputs, TableStore


class PanelRun:
    def __init__(self, spark: SparkSession, inputs: PanelInputs, cfg: ForecastConfig = DEFAULT_CONFIG, store: TableStore | None = None):
        self.spark = spark
        self.inputs = inputs
        self.cfg = cfg
        self.store = store or TableStore.for_run(spark)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT_CONFIG, store: TableStore | None = None) -> "PanelRun":
        return cls(spark, PanelInputs.from_dir(spark, data_dir), cfg, store)

    # ---- target feed -------------------------------------------------
    @cached_property
    def counties(self) -> DataFrame:
        return self.inputs.counties.select("county", "list_order")

    def clean_target(self) -> DataFrame:
        return prepare.clean_feed(self.inputs.market, self.counties, self.cfg)

    @cached_property
    def target_panel(self) -> DataFrame:
        """Base weekly panel (county, week_start, price), stored."""
        panel = prepare.weekly_mean(self.clean_target())
        return self.store.write(panel, "target_panel")

    @cached_property
    def delivery_means(self) -> DataFrame:
        """(delivery, county, week_start, rows, price): every delivery averaged on its own."""
        return revisions.delivery_weekly_means(self.inputs.revisions, self.counties, self.cfg)

    @cached_property
    def merged(self) -> DataFrame:
        """Merged target panel (county, week_start, price, source), upserted into the stored panel."""
        incoming = revisions.as_delivery(self.target_panel).unionByName(
            self.delivery_means.select("delivery", "county", "week_start", "price")
        )
        stored = self.store.read("merged_panel") if self.store.exists("merged_panel") else None
        return self.store.write(revisions.merge_panels(incoming, stored), "merged_panel")

    @cached_property
    def summary(self) -> DataFrame:
        return recent.history_summary(self.merged, self.cfg)

    # ---- auxiliary feed ----------------------------------------------
    @cached_property
    def aux_panel(self) -> DataFrame:
        """Auxiliary weekly panel (county, week_start, price), stored."""
        clean = prepare.clean_feed(self.inputs.ministry, self.counties, self.cfg)
        return self.store.write(prepare.weekly_mean(clean), "aux_panel")

    @cached_property
    def neighbors(self) -> DataFrame:
        points = geo.located_candidates(self.inputs.locations, self.counties)
        return self.store.write(geo.nearest_neighbor(points), "nearest_neighbor")

    @cached_property
    def imputation(self) -> impute.AuxImputation:
        return impute.impute_aux(self.aux_panel, self.grid, self.neighbors, self.cfg)

    @cached_property
    def grid(self) -> DataFrame:
        return grid.week_grid(self.counties, self.cfg)

    @cached_property
    def dense(self) -> DataFrame:
        """(county, week_start, aux_price): observed weekly means on the grid."""
        return grid.densify(self.grid, self.aux_panel)

    @cached_property
    def coverage(self) -> DataFrame:
        return grid.coverage(self.dense, self.cfg)

    def ratios(self, approximate: bool = False) -> DataFrame:
        if not approximate:
            return self.imputation.ratios
        first, last, _ = grid.grid_mondays(self.cfg)
        observed = self.aux_panel.where(F.col("week_start").between(first, last)).select("county", "week_start", F.col("price").alias("aux_price"))
        return geo.neighbor_ratio(observed, self.neighbors, self.cfg, approximate=True)

    @property
    def neighbor_filled(self) -> DataFrame:
        return self.imputation.filled

    @cached_property
    def aux_dense(self) -> DataFrame:
        """Gap-free auxiliary panel (county, week_start, aux_price, aux_smooth), stored."""
        return self.store.write(self.imputation.result, "aux_dense")

    # ---- features ----------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        """Feature table, stored."""
        return self.store.write(feat.feature_table(self.merged, self.aux_dense, self.cfg), "features")

    def split_rows(self, split: str) -> DataFrame:
        return self.features.where(F.col("split") == split)

    # ---- forecasting -------------------------------------------------
    @cached_property
    def region_dates(self) -> DataFrame:
        return forecast.region_dates(self.counties, self.inputs.dates)

    @cached_property
    def forecast_grid(self) -> DataFrame:
        """Every listed region × forecast date with latest lags and the aux value of exactly that week."""
        state = recent.latest_state(self.summary, self.cfg)
        aux_at = self.aux_dense.select(
            "county", F.col("week_start").alias("forecast_date"), "aux_smooth", F.lit(True).alias("aux_present")
        )
        g = self.region_dates.join(shuffled(state), "county", "left").join(shuffled(aux_at), ["county", "forecast_date"], "left")
        present = F.coalesce(F.col("aux_present"), F.lit(False))
        return g.select(
            "county",
            "list_order",
            "forecast_date",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            present.alias("aux_present"),
            F.when(present, F.col("aux_smooth")).otherwise(F.col("lag_1")).alias("aux_feature"),
            "lag_1",
            "lag_2",
            "trend",
            "roll_mean_3",
        )

    def momentum_by_region(self, summary: DataFrame | None = None) -> DataFrame:
        return recent.recent_momentum(self.summary if summary is None else summary, self.cfg)
