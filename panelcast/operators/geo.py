"""Geography: nearest other region, neighbour price ratio and neighbour fill.

Nearest neighbour without all pairs: points become 3-D unit vectors and are
bucketed into cubic cells. Each pending point is compared only with points in
the 3×3×3 block of cells around its own. Any point outside that block is more
than one cell side away (straight-line chord), so when the best candidate
found lies within one cell side, it is provably the nearest, ties included.
Points not yet proven move to a coarser level; once a cell is as large as the
sphere's diameter the block holds every point, so the search always ends.
Work per level is the pending points times the points in their blocks, never
all pairs of a dense group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ForecastConfig
from panelcast.functions import haversine_km
from panelcast.operators.grid import grid_mondays
from panelcast.operators.joins import shuffled

# Relative margin on the proof test, far above floating-point error.
_PROOF_MARGIN = 1e-9
# Each level multiplies the cell side by this factor.
_LEVEL_GROWTH = 4.0
# Region-weeks that one task sorts to measure price ratios.
_RATIO_ROWS = 250_000


def located_candidates(locations: DataFrame, counties: DataFrame) -> DataFrame:
    """(county, lat, lon) of listed regions whose coordinates are both present."""
    located = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("key").alias("county"), "lat", "lon"
    )
    return located.join(counties.select("county"), "county", "left_semi")


def _unit_vectors(points: DataFrame) -> DataFrame:
    phi, lam = F.radians("lat"), F.radians("lon")
    return points.select(
        "county", "lat", "lon",
        (F.cos(phi) * F.cos(lam)).alias("x"),
        (F.cos(phi) * F.sin(lam)).alias("y"),
        F.sin(phi).alias("z"),
    )


def _with_cells(df: DataFrame, side: float) -> DataFrame:
    return df.select(
        "*", *[F.floor(F.col(a) / F.lit(side)).alias(f"c{a}") for a in ("x", "y", "z")]
    )


def _coincident(pts: DataFrame) -> DataFrame:
    """Per shared coordinate, its two smallest names (rows only where two or more regions share it)."""
    rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("county"))
    top2 = pts.select("county", "lat", "lon").withColumn("_r", rank).where("_r <= 2")
    return (
        top2.groupBy("lat", "lon")
        .agg(F.min("county").alias("first"), F.max("county").alias("second"), F.count(F.lit(1)).alias("m"))
        .where("m = 2")
        .drop("m")
    )


def nearest_neighbor(points: DataFrame) -> DataFrame:
    """(county, neighbor, distance_km) for every point that has another point.

    ``points`` is (county, lat, lon) with unique, non-null keys and coordinates.
    Ties in distance go to the smaller neighbour name (binary string order).
    Regions sharing a coordinate resolve at distance 0 among themselves; only
    one representative per coordinate (its smallest name) enters the cell search.
    Each level's outcome is checkpointed, so the loop's lineage stays one level deep.
    """
    spark = points.sparkSession
    pts = _unit_vectors(points).cache()
    empty = spark.createDataFrame([], "county string, neighbor string, distance_km double")

    shared = _coincident(pts).cache()
    found: list[DataFrame] = [
        pts.select("county", "lat", "lon")
        .join(shared, ["lat", "lon"])
        .select(
            "county",
            F.when(F.col("county") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("neighbor"),
            F.lit(0.0).alias("distance_km"),
        )
    ]
    # One point per distinct coordinate: the smallest name wins any tie at that spot.
    reps_rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("county"))
    reps = pts.withColumn("_r", reps_rank).where("_r = 1").drop("_r").cache()
    coords = ["county", "lat", "lon", "x", "y", "z"]
    pending = pts.join(shared.select("lat", "lon"), ["lat", "lon"], "left_anti").select(*coords)

    stats = reps.agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.max(a) - F.min(a)).alias(f"e{a}") for a in ("x", "y", "z")],
    ).first()
    if stats is None or stats["n"] < 2:
        return found[0] if stats is not None and stats["n"] >= 1 else empty
    # Initial cell side: a few points per cell over the occupied patch of the sphere,
    # shrunk so that the densest cell also holds only a few (points lie on a surface,
    # so a cell with k points is split by sqrt(k) per side). A dense cluster then
    # resolves at fine levels and is never paired with itself wholesale.
    extents = sorted([stats["ex"], stats["ey"], stats["ez"]], reverse=True)
    side = max(2.0 * math.sqrt(max(extents[0] * extents[1], 1e-18) / stats["n"]), 1e-7)
    densest = _with_cells(reps, side).groupBy("cx", "cy", "cz").count().agg(F.max("count")).first()[0]
    if densest > 4:
        side = max(side / math.sqrt(densest / 4.0), 1e-7)

    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    while True:
        last_level = side >= 2.0
        cand = _with_cells(reps, side).select(
            F.col("county").alias("neighbor"),
            F.col("lat").alias("nlat"), F.col("lon").alias("nlon"),
            F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz"),
            "cx", "cy", "cz",
        )
        probe = (
            _with_cells(pending, side)
            .withColumn("dx", F.explode(offsets))
            .withColumn("dy", F.explode(offsets))
            .withColumn("dz", F.explode(offsets))
            .select(
                "county", "lat", "lon", "x", "y", "z",
                (F.col("cx") + F.col("dx")).alias("cx"),
                (F.col("cy") + F.col("dy")).alias("cy"),
                (F.col("cz") + F.col("dz")).alias("cz"),
            )
        )
        pairs = probe.join(cand, ["cx", "cy", "cz"]).where(F.col("neighbor") != F.col("county"))
        dist = haversine_km(F.col("lat"), F.col("lon"), F.col("nlat"), F.col("nlon"))
        chord = F.sqrt(
            (F.col("x") - F.col("nx")) ** 2 + (F.col("y") - F.col("ny")) ** 2 + (F.col("z") - F.col("nz")) ** 2
        )
        best = pairs.groupBy("county").agg(
            F.min(F.struct(dist.alias("d"), F.col("neighbor").alias("n"), chord.alias("c"))).alias("b")
        )
        # Pending points with no candidate in their block stay pending (null best).
        proven = F.lit(True) if last_level else F.coalesce(F.col("b.c") <= F.lit(side * (1 - _PROOF_MARGIN)), F.lit(False))
        level = pending.join(best, "county", "left").withColumn("proven", proven).checkpoint(eager=True)
        found.append(
            level.where(F.col("proven") & F.col("b").isNotNull()).select(
                "county", F.col("b.n").alias("neighbor"), F.col("b.d").alias("distance_km")
            )
        )
        if last_level:
            break
        pending = level.where(~F.col("proven")).select(*coords)
        if pending.isEmpty():
            break
        side *= _LEVEL_GROWTH
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def neighbor_ratio(
    dense: DataFrame, neighbors: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG, approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """(county, neighbor, pairs, ratio): median own ÷ neighbour price over weeks both observed.

    Weeks where the neighbour's price is 0 are left out. With fewer than
    ``min_shared_weeks`` pairs the ratio is 1.0. ``approximate`` uses
    ``percentile_approx`` instead of the exact median, for very many regions.

    Joins and medians are dealt out over as many tasks as the region-weeks need, so that a task
    needs no more memory for more regions.
    """
    tasks = 1 + neighbors.count() * grid_mondays(cfg)[2] // _RATIO_ROWS
    own = dense.select("county", "week_start", F.col("aux_price").alias("own"))
    other = dense.select(F.col("county").alias("neighbor"), "week_start", F.col("aux_price").alias("other"))
    own, other = own.where("own is not null"), other.where("other is not null and other != 0")
    paired = neighbors.select("county", "neighbor").repartition(tasks, "county").join(shuffled(own.repartition(tasks, "county")), "county")
    week = ["neighbor", "week_start"]
    shared = (
        paired.repartition(tasks, *week)
        .join(shuffled(other.repartition(tasks, *week)), week)
        .select("county", (F.col("own") / F.col("other")).alias("r"))
        .repartition(tasks, "county")
    )
    middle = F.percentile_approx("r", 0.5, accuracy) if approximate else F.median("r")
    stats = shared.groupBy("county").agg(F.count(F.lit(1)).alias("pairs"), middle.alias("m"))
    out = neighbors.select("county", "neighbor").join(shuffled(stats), "county", "left")
    pairs = F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint")
    ratio = F.when(pairs >= cfg.min_shared_weeks, F.col("m")).otherwise(F.lit(1.0))
    return out.select("county", "neighbor", pairs.alias("pairs"), ratio.cast("double").alias("ratio"))


def neighbor_fill(dense: DataFrame, cover: DataFrame, ratios: DataFrame, observed: DataFrame | None = None) -> DataFrame:
    """(county, week_start, aux_price, filled): sparse regions borrow the neighbour's observed price × ratio.

    Only the neighbour's own observations are used, so fills never chain. ``observed`` holds them,
    if the caller has them without the grid.
    """
    borrowers = cover.where("sparse").select("county").join(shuffled(ratios.select("county", "neighbor", "ratio")), "county")
    observed = (dense.where("aux_price is not null") if observed is None else observed).select(F.col("county").alias("neighbor"), "week_start", "aux_price")
    offers = borrowers.join(shuffled(observed), "neighbor").select("county", "week_start", (F.col("aux_price") * F.col("ratio")).alias("offer"))
    joined = dense.join(shuffled(offers), ["county", "week_start"], "left")
    borrowed = F.when(F.col("aux_price").isNull(), F.col("offer"))
    return joined.select(
        "county",
        "week_start",
        F.coalesce(F.col("aux_price"), borrowed).alias("aux_price"),
        borrowed.isNotNull().alias("filled"),
    )
