"""Which races have to be fetched again, because a raw table lacks them or some of their laps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import race_id
from pitwall.plans.lake_tables import LakeTables

#: Raw tables with rows for each race, by the name of their typed table.
RACE_TABLES = {
    "results": "race_results", "qualifying": "qualifying", "sprint_results": "sprint_results",
    "pit_stops": "pit_stops", "lap_times": "lap_times",
}


def lacking_laps(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """For each race with results, how many laps that its drivers completed have no row."""
    driven = results.groupBy("race_id", "driver_id").agg(F.coalesce(F.max("laps_completed"), F.lit(0)).alias("completed"))
    laps = lap_times.select(F.col("race_id").alias("of_race"), F.col("driver_id").alias("of_driver"), "lap")
    same = (F.col("race_id") == F.col("of_race")) & (F.col("driver_id") == F.col("of_driver"))
    found = driven.join(laps, same & F.col("lap").between(1, F.col("completed")), "left")
    by_driver = found.groupBy("race_id", "driver_id", "completed").agg(F.count_distinct("lap").alias("found"))
    return by_driver.groupBy("race_id").agg(F.sum(F.greatest("completed", F.lit(0)) - F.col("found")).alias("lacking"))


def refetch_plan(tables: LakeTables) -> DataFrame:
    """One row for each race and raw table to fetch again, with the ``reason``.

    A race of the calendar was run if any table has a row for it. Tables without a row for such a
    race are missing; sprint results are only expected where the calendar has a sprint. Lap times are
    incomplete if they lack laps that the results count; ``missing_laps`` says how many.
    """
    typed = {raw: tables.silver(name) for name, raw in RACE_TABLES.items()}
    present = reduce(
        DataFrame.unionByName, (rows.select("race_id", F.lit(raw).alias("table_name")) for raw, rows in typed.items())
    )
    present = present.groupBy("race_id").agg(F.collect_set("table_name").alias("present"))  # at most five names
    scheduled = tables.raw.table("races").select(
        race_id(F.col("season").try_cast("int"), F.col("round").try_cast("int")).alias("race_id"), "Sprint"
    )
    scheduled = scheduled.groupBy("race_id").agg(F.count("Sprint").alias("sprints"))
    always = F.array(*[F.lit(raw) for raw in typed if raw != "sprint_results"])
    expected = F.when(F.col("sprints") > 0, F.array_append(always, F.lit("sprint_results"))).otherwise(always)

    runs = scheduled.join(present, "race_id").join(lacking_laps(typed["race_results"], typed["lap_times"]), "race_id", "left")
    lacking = F.coalesce("lacking", F.lit(0))
    incomplete = F.array_contains("present", "lap_times") & (lacking > 0)
    names = F.array_except(expected, "present")
    names = F.when(incomplete, F.array_append(names, F.lit("lap_times"))).otherwise(names)
    runs = runs.withColumn("table_name", F.explode(names))
    return runs.select(
        "race_id", "table_name",
        F.when(F.array_contains("present", F.col("table_name")), "incomplete").otherwise("missing").alias("reason"),
        F.when(F.col("table_name") == "lap_times", lacking).alias("missing_laps"),
    )
