"""Data-quality checks of the lake tables, each returning a DataFrame of findings."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_to_micros
from pitwall.functions.status import STATUS_CATEGORIES
from pitwall.operators import checks
from pitwall.plans.lake_tables import LakeTables
from pitwall.schemas import SILVER_KEYS, silver_schema


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _tagged(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], *df.columns)


def unique_keys(t: LakeTables) -> DataFrame:
    """Repeated primary keys of the typed fact tables and the calendar."""
    tables = ["results", "qualifying", "pit_stops", "lap_times", "races"]
    return _union([
        _tagged(checks.duplicate_keys(t.silver(n), SILVER_KEYS[n]), table_name=n) for n in tables
    ])


REQUIRED_COLUMNS = {
    "results": ["race_id", "driver_id", "constructor_id", "season", "round"],
    "lap_times": ["race_id", "driver_id", "lap"],
    "drivers": ["driver_id", "full_name"],
}


def not_null(t: LakeTables) -> DataFrame:
    """Null counts of the required columns, zero included."""
    return _union([
        _tagged(checks.null_counts(t.silver(n), cols), table_name=n)
        for n, cols in REQUIRED_COLUMNS.items()
    ])


RANGE_RULES = {
    "results": [
        ("grid_position", 0, 30), ("finish_position", 1, 30), ("points", 0, 26),
        ("laps_completed", 0, 100),
    ],
    "lap_times": [("lap", 1, 100)],
    "pit_stops": [("stop_duration", timedelta(seconds=1), timedelta(seconds=120))],
}


def ranges(t: LakeTables) -> DataFrame:
    """Values outside the plausible bounds of real races, counted per rule."""
    return _union([
        _tagged(checks.range_violations(t.silver(n), rules), table_name=n)
        for n, rules in RANGE_RULES.items()
    ])


def allowed_status_categories(t: LakeTables) -> DataFrame:
    return checks.values_outside(t.silver("status"), "status_category", STATUS_CATEGORIES)


def foreign_keys(t: LakeTables) -> DataFrame:
    """Fact rows whose race, driver or constructor has no parent row."""
    res = t.silver("results")
    relations = [
        ("results.race_id->races", res, t.silver("races"), ["race_id"]),
        ("results.driver_id->drivers", res, t.silver("drivers"), ["driver_id"]),
        ("results.constructor_id->constructors", res, t.silver("constructors"),
         ["constructor_id"]),
        ("lap_times.race_id|driver_id->results", t.silver("lap_times"), res,
         ["race_id", "driver_id"]),
        ("pit_stops.race_id|driver_id->results", t.silver("pit_stops"), res,
         ["race_id", "driver_id"]),
    ]
    return _union([
        _tagged(checks.orphans(child, parent, keys), relation=name)
        for name, child, parent, keys in relations
    ])


PATTERN_RULES = [
    ("races", "race_id", r"^\d{4}_\d{2}$"),
    ("circuits", "circuit_id", r"^[a-z0-9_]+$"),
    ("constructors", "constructor_id", r"^[a-z0-9_]+$"),
    ("drivers", "driver_code", r"^[A-Z]{3}$"),
]


def patterns(t: LakeTables) -> DataFrame:
    return _union([
        _tagged(checks.pattern_violations(t.silver(n), c, rx), table_name=n, column_name=c)
        for n, c, rx in PATTERN_RULES
    ])


def dense_sequences(t: LakeTables) -> DataFrame:
    """Pit stops per driver-race and standings per race must be numbered 1..N."""
    return _union([
        _tagged(checks.sequence_gaps(t.silver("pit_stops"), ["race_id", "driver_id"],
                                     "stop_number"), check_name="pit_stop_number"),
        _tagged(checks.sequence_gaps(t.intermediate("championship_state"), ["race_id"],
                                     "standing_after_race"), check_name="standing"),
    ])


def monotonic_points(t: LakeTables) -> DataFrame:
    """Entries whose cumulative points fall below the previous entry's in the season."""
    found = checks.decreases(
        t.intermediate("championship_state"), ["season", "driver_id"],
        [F.col("race_date").asc_nulls_first(), F.col("race_id").asc_nulls_first()],
        "cumulative_points",
    )
    return found.select("season", "driver_id", "race_id",
                        F.col("previous_cumulative_points").alias("previous_points"),
                        "cumulative_points")


MINIMUM_ROWS = {"lap_times": 5000, "results": 400, "races": 20}


def row_counts(t: LakeTables) -> DataFrame:
    """Normalised laps against cleaned laps, and each typed table against its minimum."""
    def count(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("actual"))

    laps = count(t.silver("lap_times"))
    paced = count(t.intermediate("lap_pace_normalized")).crossJoin(
        laps.withColumnRenamed("actual", "expected")
    )
    parts = [paced.select(F.lit("lap_pace_rows").alias("check_name"), "actual", "expected",
                          (F.col("actual") == F.col("expected")).alias("passed"))]
    names = {"lap_times": "laps_min", "results": "results_min", "races": "races_min"}
    for table, minimum in MINIMUM_ROWS.items():
        parts.append(count(t.silver(table)).select(
            F.lit(names[table]).alias("check_name"), "actual",
            F.lit(minimum).cast("bigint").alias("expected"),
            (F.col("actual") >= minimum).alias("passed"),
        ))
    return _union(parts)


def champion_has_most_points(t: LakeTables) -> DataFrame:
    """Seasons whose champion's points differ from the season's maximum published points."""
    best = t.silver("driver_standings").groupBy("season").agg(
        F.max("final_points").alias("max_points")
    )
    out = t.mart("season_summary").join(best, "season", "left")
    same = F.coalesce(F.col("champion_points") == F.col("max_points"), F.lit(False))
    return out.where(~same).select("season", "champion_points", "max_points")


SCHEMA_CHECKED = ["results", "lap_times", "races"]


def schemas(spark: SparkSession, stored: dict[str, DataFrame]) -> DataFrame:
    """Columns missing, extra or of another type in the stored typed tables."""
    rows = [
        (name, column, expected, actual)
        for name, df in stored.items()
        for column, expected, actual in checks.schema_differences(df.schema, silver_schema(name))
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, actual_type string"
    )


def row_rules(t: LakeTables, tolerance: float = 1e-6) -> DataFrame:
    """Overperformance equals points minus expected; the difficulty index is finite."""
    over = t.mart("driver_overperformance")
    identity = F.abs(
        F.col("total_overperformance")
        - (F.col("total_points") - F.col("total_expected_points"))
    ) <= tolerance
    broken = over.where(~F.coalesce(identity, F.lit(False))).select(
        F.lit("overperformance_identity").alias("rule_name"),
        checks.joined_key(["season", "driver_id"]).alias("row_key"),
        F.col("total_overperformance").alias("value"),
    )
    idx = F.col("difficulty_index")
    infinite = idx.isin(float("inf"), float("-inf"))
    not_finite = t.mart("circuit_difficulty_index").where(F.isnan(idx) | infinite).select(
        F.lit("difficulty_finite").alias("rule_name"),
        F.col("circuit_id").alias("row_key"),
        idx.alias("value"),
    )
    return broken.unionByName(not_finite)


def key_sets(t: LakeTables) -> DataFrame:
    """Champion seasons must equal summary seasons; result races must be scheduled."""
    champions = t.silver("driver_standings").where(F.col("final_position") == 1)
    seasons = checks.key_set_differences(champions, t.mart("season_summary"), "season")
    races = checks.key_set_differences(t.silver("results"), t.silver("races"), "race_id").where(
        F.col("side") == "left_only"
    )
    return _tagged(seasons, check_name="summary_seasons").unionByName(
        _tagged(races, check_name="results_races")
    )


def lap_time_quantiles(t: LakeTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p99 of all lap times in seconds, with their plausibility flags.

    The quantiles come from a mergeable sketch with rank error about 1/accuracy
    of the row count, so the whole table is summarised without sorting it.
    """
    seconds = duration_to_micros(F.col("lap_time")) / 1e6
    q = t.silver("lap_times").where(F.col("lap_time").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_laps"),
        F.percentile_approx(seconds, [0.5, 0.99], accuracy).alias("q"),
    )
    median, p99 = F.col("q")[0], F.col("q")[1]
    return q.select(
        "n_laps", median.alias("median_s"), p99.alias("p99_s"),
        median.between(60, 130).alias("median_ok"), (p99 <= 360).alias("p99_ok"),
    )
