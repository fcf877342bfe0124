"""Declared columns, types and keys of every lake table.

Raw tables are all-string; their column lists say which fields the cleaning
steps read.  Typed tables are declared as DDL strings so that a reader can see
each table's shape at a glance; ``struct_type`` turns one into a ``StructType``.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, StructType

# Raw tables: name -> columns the cleaning steps read.  Every value is text.
RAW_COLUMNS: dict[str, list[str]] = {
    "circuits": ["season", "circuitId", "circuitName", "url", "Location"],
    "races": ["season", "round", "raceName", "date", "time", "url", "Circuit", "Sprint"],
    "status_codes": ["statusId", "status", "count"],
    "drivers": [
        "season", "driverId", "code", "permanentNumber", "givenName", "familyName",
        "dateOfBirth", "nationality", "url",
    ],
    "constructors": ["season", "constructorId", "name", "nationality", "url"],
    "race_results": [
        "season", "round", "raceName", "date", "number", "position", "positionText", "grid",
        "laps", "points", "status", "Driver", "Constructor", "Time", "FastestLap",
    ],
    "qualifying": [
        "season", "round", "raceName", "date", "number", "position", "Q1", "Q2", "Q3",
        "Driver", "Constructor",
    ],
    "sprint_results": [
        "season", "round", "raceName", "date", "position", "grid", "laps", "points", "status",
        "Driver", "Constructor", "Time",
    ],
    "driver_standings": [
        "season", "round", "position", "positionText", "points", "wins", "Driver", "Constructors",
    ],
    "constructor_standings": [
        "season", "round", "position", "positionText", "points", "wins", "Constructor",
    ],
    "pit_stops": ["season", "round", "driverId", "lap", "stop", "time", "duration"],
    "lap_times": ["season", "round", "lap", "driverId", "position", "time"],
}

DURATION = "interval day to second"

RACE_KEY_DDL = "race_id string, season int, round int, race_date date"

# Typed (silver) tables.
SILVER_DDL: dict[str, str] = {
    "seasons": "season int, url string",
    "circuits": (
        "circuit_id string, circuit_name string, url string, country string, city string, "
        "lat double, lon double"
    ),
    "drivers": (
        "driver_id string, driver_code string, permanent_number int, given_name string, "
        "family_name string, full_name string, date_of_birth date, nationality string, url string"
    ),
    "constructors": (
        "constructor_id string, constructor_name string, nationality string, url string"
    ),
    "status": "status_id int, status string, historical_count bigint, status_category string",
    "races": (
        "season int, round int, race_name string, circuit_id string, race_date date, "
        "url string, race_id string, race_start_utc timestamp"
    ),
    "results": (
        f"{RACE_KEY_DDL}, driver_id string, constructor_id string, car_number int, "
        "grid_position int, finish_position int, finish_position_text string, points double, "
        "laps_completed int, finish_status string, finished_flag boolean, "
        f"race_time {DURATION}, fastest_lap_no int, fastest_lap_time {DURATION}, "
        "fastest_lap_kph double"
    ),
    "qualifying": (
        f"{RACE_KEY_DDL}, driver_id string, constructor_id string, car_number int, "
        f"quali_position int, q1_time {DURATION}, q2_time {DURATION}, q3_time {DURATION}, "
        f"best_quali_time {DURATION}, gap_to_pole {DURATION}"
    ),
    "sprint_results": (
        f"{RACE_KEY_DDL}, driver_id string, constructor_id string, grid_position int, "
        "finish_position int, sprint_points double, laps_completed int, finish_status string, "
        f"finished_flag boolean, sprint_time {DURATION}"
    ),
    "driver_standings": (
        "season int, final_round int, driver_id string, final_position int, "
        "final_points double, season_wins int"
    ),
    "constructor_standings": (
        "season int, final_round int, constructor_id string, final_position int, "
        "final_points double, season_wins int"
    ),
    "pit_stops": (
        f"{RACE_KEY_DDL}, driver_id string, stop_number int, lap int, clock_time string, "
        f"stop_duration {DURATION}"
    ),
    "lap_times": (
        f"{RACE_KEY_DDL}, driver_id string, lap int, position_at_lap int, lap_time {DURATION}"
    ),
}

SILVER_KEYS: dict[str, list[str]] = {
    "seasons": ["season"],
    "circuits": ["circuit_id"],
    "drivers": ["driver_id"],
    "constructors": ["constructor_id"],
    "status": ["status_id"],
    "races": ["race_id"],
    "results": ["race_id", "driver_id"],
    "qualifying": ["race_id", "driver_id"],
    "sprint_results": ["race_id", "driver_id"],
    "driver_standings": ["season", "driver_id"],
    "constructor_standings": ["season", "constructor_id"],
    "pit_stops": ["race_id", "driver_id", "stop_number"],
    "lap_times": ["race_id", "driver_id", "lap"],
}


def struct_type(ddl: str) -> StructType:
    """Parse a column-list DDL string into a ``StructType`` (needs an active session)."""
    parsed = DataType.fromDDL(ddl)
    assert isinstance(parsed, StructType)
    return parsed


def silver_schema(name: str) -> StructType:
    return struct_type(SILVER_DDL[name])
