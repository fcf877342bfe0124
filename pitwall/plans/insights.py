"""Ad-hoc analyses over the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.casts import strict
from pitwall.functions.durations import duration_to_millis


def fastest_laps(lap_times: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest laps ever, ties by race, driver and lap, ranked 1..k.

    Planned as a distributed top-k (each task keeps its own best k), so only
    k rows per task reach the final merge.
    """
    order = [F.col("lap_time").asc(), F.col("race_id").asc_nulls_last(),
             F.col("driver_id").asc_nulls_last(), F.col("lap").asc_nulls_last()]
    top = lap_times.where(F.col("lap_time").isNotNull()).orderBy(*order).limit(k)
    # k rows only: numbering them in one partition is free.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "race_id", "driver_id", "lap",
        duration_to_millis(F.col("lap_time")).alias("lap_time_ms"),
    )


def approx_distinct_drivers(raw_laps: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct drivers with lap rows per season (HyperLogLog++ sketch)."""
    return raw_laps.groupBy(strict("season", "int", "season").alias("season")).agg(
        F.approx_count_distinct("driverId", rsd=relative_error).alias("n_drivers")
    )


def race_winners_by_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit and driver, the number of distinct races won there."""
    wins = results.where(
        (F.col("finish_position") == 1) & F.col("finish_position_text").rlike(r"^\d+$")
    )
    # The calendar is fixed-size.
    circuits = F.broadcast(races.select("race_id", "circuit_id"))
    return wins.join(circuits, "race_id", "inner").groupBy("circuit_id", "driver_id").agg(
        F.count_distinct("race_id").alias("wins")
    )
