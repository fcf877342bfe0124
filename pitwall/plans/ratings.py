"""How fast drivers are, apart from their cars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_to_micros
from pitwall.operators.graphs import linked_groups, potentials
from pitwall.sources.scratch import Scratch


def pace_ratings(qualifying: DataFrame, scratch: Scratch) -> DataFrame:
    """Each driver's pace factor from best qualifying times against teammates; lower is faster.

    Only teammates in the same race share a car, so only they are compared; teams that drivers have
    in common link the rest. The factors make the squared log differences within the cars of a
    team in a race smallest. Factors of one linked group multiply to 1; groups can't be compared.
    """
    micros = duration_to_micros(F.col("best_quali_time"))
    times = qualifying.where(micros > 0).select("race_id", "constructor_id", F.col("driver_id").alias("node"), F.log(micros).alias("pace"))
    team = ["race_id", "constructor_id"]
    cars = times.groupBy(*team).agg(F.count(F.lit(1)).alias("cars"), F.avg("pace").alias("mean"))
    times = scratch.stored(times.join(cars, team, "left"))  # rows without team stay, alone

    share = F.when(F.col("cars") > 1, 1 / F.col("cars")).otherwise(1.0)
    nodes = times.groupBy("node").agg(
        F.count_if(F.col("cars") > 1).alias("n_compared"),
        F.sum(1 - share).alias("weight"),
        F.sum(F.when(F.col("cars") > 1, F.col("pace") - F.col("mean")).otherwise(0.0)).alias("pull"),
    )
    nodes = scratch.stored(nodes)
    mates = times.where("cars > 1").select(*team, "node", "cars")
    edges = mates.join(mates.select(*team, F.col("node").alias("other")), team).where("node != other")
    edges = scratch.stored(edges.groupBy("node", "other").agg(F.sum(1 / F.col("cars")).alias("weight")))

    groups = linked_groups(nodes, edges, scratch)
    found = groups.join(potentials(nodes, edges, scratch), "node")
    middle = found.groupBy("linked_group").agg(F.avg("x").alias("middle"))
    return found.join(middle, "linked_group").join(nodes, "node").select(
        F.col("node").alias("driver_id"), "linked_group", "n_compared", F.exp(F.col("x") - F.col("middle")).alias("pace_factor")
    )
