"""Upkeep of a stored target panel: deliveries taken in and withdrawn, rewriting only the quarters they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import revisions
from panelcast.plans.run import PanelRun
from panelcast.sources import TableStore
from panelcast.sources.parts import PartedTable

PAIR = ["county", "week_start"]


def stored_panel(store: TableStore, name: str = "panel") -> PartedTable:
    """A merged panel split by the quarter of its weeks."""
    quarter = F.date_format(F.trunc("week_start", "quarter"), "yyyy-MM")
    return PartedTable(store, name, "county string, week_start date, price double, source int", quarter)


def take_in(panel: PartedTable, incoming: DataFrame) -> DataFrame:
    """Upsert weekly rows (delivery, county, week_start, price) into the stored panel, and return it.

    Taking in the same rows again changes nothing.
    """
    parts = panel.parts_of(incoming)
    return panel.replace(revisions.merge_panels(incoming, panel.read(parts)), parts) if parts else panel.read()


def withdraw(panel: PartedTable, deliveries: DataFrame, withdrawn: list[int]) -> DataFrame:
    """Take deliveries out of the stored panel again, and return what that changes.

    ``deliveries`` has the weekly rows (delivery, county, week_start, price) of all deliveries, the
    base panel as number 0. Where a withdrawn delivery had won, the highest remaining one holds
    again; without one the row goes. Returns (county, week_start, old_source, old_price, new_source,
    new_price), stored, with nulls for rows that go. Withdrawing again changes nothing.
    """
    lost = panel.read().where(F.col("source").isin(withdrawn))
    remaining = deliveries.where(~F.col("delivery").isin(withdrawn)).join(lost.select(PAIR), PAIR, "left_semi")
    after = revisions.merge_panels(remaining).select(*PAIR, F.col("source").alias("new_source"), F.col("price").alias("new_price"))
    changes = lost.select(*PAIR, F.col("source").alias("old_source"), F.col("price").alias("old_price")).join(after, PAIR, "left")
    changes = panel.store.write(changes, f"{panel.name}_withdrawals")
    if parts := panel.parts_of(changes):
        back = changes.where("new_source is not null").select(*PAIR, F.col("new_price").alias("price"), F.col("new_source").alias("source"))
        panel.replace(panel.read(parts).where(~F.col("source").isin(withdrawn)).unionByName(back), parts)
    return changes


WITHDRAWN = [2, 4]


def delivery_withdrawal_job(spark: SparkSession, data_dir: str, withdrawn: list[int] = WITHDRAWN) -> DataFrame:
    """Regions and weeks whose price changes when faulty deliveries are withdrawn from the stored panel, with the prices before and after."""
    run = PanelRun.open(spark, data_dir)
    means = run.delivery_means.select("delivery", *PAIR, "price")
    deliveries = run.store.write(revisions.as_delivery(run.target_panel).unionByName(means), "deliveries")
    panel = stored_panel(run.store)
    panel.replace(revisions.merge_panels(deliveries))
    return withdraw(panel, deliveries, withdrawn)
