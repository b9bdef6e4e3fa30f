"""Connected components of a link table by alternating large-star and small-star steps.

Each step only groups and joins the link table, so no component is ever held in one task.
A step with no effect on the links ends the loop; every round's links are stored, so a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.workspace import Workspace


def _large_star(links: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood (links hold u > v)."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    # Stored, so that the join reads it through an exchange of its own and can split a node with very many links.
    smallest = workspace.put(f"{name}_smallest", smallest)
    upward = links.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return upward.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (links hold u > v)."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest).distinct()


def connected_components(links: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Component of every linked node.

    `links` has two columns of comparable ids, in any order and repeated at will; loops and
    null ends are ignored. Returns (node, component), where component is the smallest id
    reachable. Nodes without links are not returned; no links give an empty table.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    found = links.where(a.isNotNull() & b.isNotNull() & (a != b))
    current = workspace.put(f"{name}_0", found.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    step, before = 0, None
    while True:
        step += 1
        following = workspace.put(f"{name}_{step}", _small_star(_large_star(current, workspace, f"{name}_{step}")))
        state = following.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        workspace.drop(f"{name}_{step - 1}", f"{name}_{step}_smallest")
        current = following
        if state == before:
            break
        before = state
    roots = current.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
