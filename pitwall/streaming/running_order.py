"""Running order per race and driver, maintained from streamed lap timing.

State: one row per (race, driver) with the set of its laps.  Late laps of
earlier races simply update those rows.  The state lives in the query's
checkpoint, so a restarted query continues without counting a lap twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.durations import clock_millis
from pitwall.functions.text import race_id
from pitwall.schemas import RAW_COLUMNS
from pitwall.streaming.sink import latest_rows, run_available

KEYS = ["race_id", "driver_id"]
SCHEMA = (
    "race_id string, driver_id string, laps_seen bigint, last_lap int, "
    "position_at_last_lap int, total_time_ms bigint"
)


def raw_stream(spark: SparkSession, source_dir: str, table: str, per_batch: int = 1 << 30) -> DataFrame:
    """A raw all-string table read as a stream of its Parquet files in ``source_dir``.

    Each batch takes about ``per_batch`` bytes of files: every batch has a fixed cost, so their number
    must not follow the number of files.
    """
    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS[table])
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", per_batch)
        .parquet(f"{source_dir}/{table}*.parquet")  # files, or folders of part files
    )


def running_order(laps: DataFrame) -> DataFrame:
    """Updating aggregate of raw lap rows (streaming or batch).

    The set of a driver's laps in a race is both the aggregate and the memory of the rows seen, so a
    repeated row changes nothing. It ends with the race.
    """
    season, rnd = F.col("season").try_cast("int"), F.col("round").try_cast("int")
    typed = laps.select(
        race_id(season, rnd).alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.struct(
            F.col("lap").try_cast("int").alias("lap"),
            F.col("position").try_cast("int").alias("position"),
            clock_millis("time").alias("ms"),
        ).alias("entry"),
    )
    seen = typed.groupBy(*KEYS).agg(F.collect_set("entry").alias("laps"))
    numbered = F.filter("laps", lambda entry: entry["lap"].isNotNull())
    times = F.filter("laps", lambda entry: entry["ms"].isNotNull())
    total = F.aggregate(times, F.lit(0).cast("bigint"), lambda so_far, entry: so_far + entry["ms"])
    return seen.select(
        *KEYS,
        F.size(numbered).cast("bigint").alias("laps_seen"),
        F.array_max(numbered)["lap"].alias("last_lap"),
        F.array_max(numbered)["position"].alias("position_at_last_lap"),
        F.when(F.size(times) > 0, total).alias("total_time_ms"),
    )


def refresh_running_order(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Process every lap file not yet seen, then return the running order per race and driver."""
    updates = running_order(raw_stream(spark, source_dir, "lap_times"))
    run_available(updates, state_dir)
    return latest_rows(spark, f"{state_dir}/updates", KEYS, SCHEMA)
