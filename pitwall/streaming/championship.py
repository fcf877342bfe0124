"""Season championship totals per driver, maintained from streamed results.

Race and sprint results arrive as two streams.  State is kept per (season,
driver): one entry per (race or sprint, round), so a repeated row replaces its
own entry instead of adding to the totals, and the state of a key never grows
beyond two entries per round of a season.  The per-key update is a small
pandas function run by ``applyInPandasWithState``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.functions.casts import json_struct
from pitwall.streaming.running_order import raw_stream
from pitwall.streaming.sink import latest_rows, run_available

KEYS = ["season", "driver_id"]
SCHEMA = (
    "season int, driver_id string, total_points double, races_entered bigint, wins bigint, "
    "last_round int"
)
STATE_SCHEMA = "kinds array<string>, rounds array<int>, points array<double>, wins array<boolean>"
ENTRY_COLUMNS = ["kind", "round", "points", "win"]

# Ship this module's update function to the Python workers by value, so they
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def entries(race_results: DataFrame, sprint_results: DataFrame) -> DataFrame:
    """Race and sprint rows as (season, driver_id, kind, round, points, win)."""
    def common(df: DataFrame, kind: str) -> list:
        return [
            F.col("season").try_cast("int").alias("season"),
            json_struct("Driver", "driverId string")["driverId"].alias("driver_id"),
            F.lit(kind).alias("kind"),
            F.col("round").try_cast("int").alias("round"),
            F.col("points").try_cast("double").alias("points"),
        ]

    won = (F.col("position").try_cast("int") == 1) & F.col("positionText").rlike(r"^\d+$")
    race = race_results.select(*common(race_results, "race"), F.coalesce(won, F.lit(False)).alias("win"))
    sprint = sprint_results.select(*common(sprint_results, "sprint"), F.lit(False).alias("win"))
    return race.unionByName(sprint)


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    # plain Python: a data frame for each driver's few rows would take most of the time
    season, driver = key
    entries = {}
    if state.exists:
        kinds, rounds, points, wins = state.get
        entries = {entry[:2]: entry[2:] for entry in zip(kinds, rounds, points, wins, strict=True)}
    for batch in batches:
        for kind, rnd, point, win in zip(*(batch[c].tolist() for c in ENTRY_COLUMNS), strict=True):
            entries[kind, None if pd.isna(rnd) else int(rnd)] = (None if pd.isna(point) else float(point), bool(win))
    state.update((
        [kind for kind, _ in entries],
        [rnd for _, rnd in entries],
        [point for point, _ in entries.values()],
        [win for _, win in entries.values()],
    ))
    rounds = {rnd for _, rnd in entries} - {None}
    yield pd.DataFrame({
        "season": [season],
        "driver_id": [driver],
        "total_points": [round(math.fsum(point or 0 for point, _ in entries.values()), 6)],
        "races_entered": [len(rounds)],
        "wins": [sum(win for _, win in entries.values())],
        "last_round": [max(rounds, default=None)],
    })


def championship_totals(stream: DataFrame) -> DataFrame:
    """Updating per (season, driver) totals of an entries stream."""
    return stream.groupBy(*KEYS).applyInPandasWithState(
        _update, SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def refresh_championship(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Process every result file not yet seen, then return the totals per season and driver."""
    stream = entries(
        raw_stream(spark, source_dir, "race_results"),
        raw_stream(spark, source_dir, "sprint_results"),
    )
    run_available(championship_totals(stream), state_dir)
    return latest_rows(spark, f"{state_dir}/updates", KEYS, SCHEMA)
