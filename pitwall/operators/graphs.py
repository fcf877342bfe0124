"""Connected groups and least-squares potentials of a graph held in DataFrames.

Both run in rounds, each of which joins the edges with one number for each node. No node's
neighbours and no group ever meet in one task. The joins ask for sorted merges, as broadcasting the
nodes in every round would bring them to the driver again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.scratch import Scratch

#: The solver stops when the squared error left is below this share of the first.
PRECISION = 1e-22
MOST_STEPS = 1000


def linked_groups(nodes: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Each of ``nodes`` (node) with the smallest node that edges (node, other) lead to, as ``linked_group``.

    ``edges`` has both directions. In each round a node takes the smallest group around it and then
    that group's own group, so the rounds grow with the logarithm of the longest way.
    """
    groups = scratch.stored(nodes.select("node", F.col("node").alias("linked_group")))
    while True:
        around = edges.join(groups.withColumnRenamed("node", "other").hint("merge"), "other").groupBy("node").agg(
            F.min("linked_group").alias("around")
        )
        nearer = groups.join(around.hint("merge"), "node", "left").select(
            "node", "linked_group", F.least("linked_group", "around").alias("near")
        )
        beyond = groups.select(F.col("node").alias("near"), F.col("linked_group").alias("beyond"))
        moved = nearer.join(beyond.hint("merge"), "near", "left").select(
            "node", F.least("near", "beyond").alias("linked_group"), (F.least("near", "beyond") != F.col("linked_group")).alias("moved")
        )
        moved = scratch.stored(moved)
        groups = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return groups


def potentials(nodes: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """A number ``x`` for each node so that weight * x - sum(edge weight * neighbour's x) equals ``pull``.

    ``nodes`` has node, weight (the sum of its edges' weights) and pull; ``edges`` has node, other and
    weight in both directions. Solved by conjugate gradients, with one written table a step; the
    numbers of a group are determined up to a constant.
    """
    scale = F.when(F.col("weight") > 0, 1 / F.col("weight")).otherwise(0.0)
    zero = F.lit(0.0)
    state = nodes.select("node", "weight", zero.alias("x"), F.col("pull").alias("left"), (F.col("pull") * scale).alias("way"))
    first = None
    for _ in range(MOST_STEPS):
        way = edges.join(state.select(F.col("node").alias("other"), "way").hint("merge"), "other")
        around = way.groupBy("node").agg(F.sum(F.col("weight") * F.col("way")).alias("around"))
        turned = F.col("weight") * F.col("way") - F.coalesce("around", zero)
        state = scratch.stored(state.join(around.hint("merge"), "node", "left").withColumn("turned", turned).drop("around"))
        total = state.agg(
            F.sum(F.col("way") * F.col("turned")).alias("bend"),
            F.sum(F.col("left") * F.col("left") * scale).alias("left"),
            F.sum(F.col("left") * F.col("turned") * scale).alias("cross"),
            F.sum(F.col("turned") * F.col("turned") * scale).alias("turned"),
        ).first()
        first = total.left if first is None else first
        if not total.bend or total.left <= PRECISION * first:
            break
        step = total.left / total.bend
        then = max(0.0, total.left - 2 * step * total.cross + step * step * total.turned)
        left = F.col("left") - step * F.col("turned")
        state = state.select(
            "node", "weight", (F.col("x") + step * F.col("way")).alias("x"), left.alias("left"),
            (left * scale + then / total.left * F.col("way")).alias("way"),
        )
    return state.select("node", "x")
