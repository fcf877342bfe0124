"""Cleaning transforms: raw all-string tables to typed tables.

Every function takes raw DataFrames (and the typed calendar where a fact needs
race keys) and returns a typed DataFrame in the declared column order.  No
I/O, no actions.  Facts attach their race keys by a broadcast join with the
calendar, whose size is fixed by the number of scheduled races.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.casts import json_struct, lenient, strict
from pitwall.functions.durations import (
    is_canonical_clock,
    is_clock_text,
    millis_to_duration,
    parse_clock_duration,
    parse_decimal_seconds,
)
from pitwall.functions.status import status_category
from pitwall.functions.text import full_name, race_id
from pitwall.operators.grouping import keep_first

SEASON_URL_PREFIX = "http://wiki.racing.example/wiki/"

# Partial JSON schemas: only the fields the typed tables use are decoded.
DRIVER_JSON = "driverId string"
CONSTRUCTOR_JSON = "constructorId string"
TIME_JSON = "millis string, time string"
FASTEST_LAP_JSON = (
    "rank string, lap string, Time struct<time: string>, "
    "AverageSpeed struct<units: string, speed: string>"
)
LOCATION_JSON = "lat string, long string, locality string, country string"
CIRCUIT_JSON = "circuitId string"

RACE_KEYS = ["race_id", "season", "round", "race_date"]

def drop_copies(raw: DataFrame) -> DataFrame:
    """Identical repeated raw rows once. Rows that differ in any column all stay, so that an
    amended row cannot vanish and the key check can report it."""
    return raw.distinct()


def calendar_keys(races: DataFrame) -> DataFrame:
    """(season, round) -> race_date, from the typed calendar, for broadcast."""
    return F.broadcast(races.select("season", "round", "race_date"))


def with_race_keys(df: DataFrame, races: DataFrame) -> DataFrame:
    """Add race_id, built from season and round, and race_date; the date is null when the race is not scheduled."""
    keyed = df.withColumn("race_id", race_id("season", "round"))
    return keyed.join(calendar_keys(races), on=["season", "round"], how="left")


def _season_round(season: str = "season", round_: str = "round") -> list[Column]:
    return [
        strict(season, "int", "season").alias("season"),
        strict(round_, "int", "round").alias("round"),
    ]


def _season_order(c: str = "season") -> Column:
    return F.col(c).try_cast("int").asc_nulls_last()


def clean_seasons(raw_races: DataFrame) -> DataFrame:
    """One row per distinct season of the calendar, with its templated wiki URL."""
    seasons = raw_races.select(strict("season", "int", "season").alias("season")).distinct()
    url = F.concat(F.lit(SEASON_URL_PREFIX), F.col("season").cast("string"), F.lit("_season"))
    return seasons.select("season", url.alias("url"))


def clean_circuits(raw: DataFrame) -> DataFrame:
    """One row per circuit from its earliest season (then smallest name); location decoded."""
    first = keep_first(
        raw.withColumn("place", json_struct("Location", LOCATION_JSON)),  # every row, so that bad JSON always fails
        ["circuitId"],
        [_season_order(), F.col("circuitName").asc_nulls_last(), F.col("url").asc_nulls_last(),
         F.col("Location").asc_nulls_last()],
    )
    loc = F.col("place")
    return first.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitName").alias("circuit_name"),
        F.col("url"),
        loc["country"].alias("country"),
        loc["locality"].alias("city"),
        lenient(loc["lat"], "double").alias("lat"),
        lenient(loc["long"], "double").alias("lon"),
    )


def clean_drivers(raw: DataFrame) -> DataFrame:
    """One row per driver from its earliest season; names kept as given."""
    first = keep_first(
        raw, ["driverId"], [_season_order(), *[F.col(c).asc_nulls_last() for c in raw.columns]]
    )
    return first.select(
        F.col("driverId").alias("driver_id"),
        F.col("code").alias("driver_code"),
        lenient("permanentNumber", "int").alias("permanent_number"),
        F.col("givenName").alias("given_name"),
        F.col("familyName").alias("family_name"),
        full_name("givenName", "familyName").alias("full_name"),
        F.try_to_date("dateOfBirth", "yyyy-MM-dd").alias("date_of_birth"),
        F.col("nationality"),
        F.col("url"),
    )


def clean_constructors(raw: DataFrame) -> DataFrame:
    """One row per team from its earliest season, so later rebrands do not show."""
    first = keep_first(
        raw, ["constructorId"],
        [_season_order(), *[F.col(c).asc_nulls_last() for c in raw.columns]],
    )
    return first.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("name").alias("constructor_name"),
        F.col("nationality"),
        F.col("url"),
    )


def clean_status(raw: DataFrame) -> DataFrame:
    """Typed status dictionary with its category."""
    return raw.select(
        strict("statusId", "int", "statusId").alias("status_id"),
        F.col("status"),
        strict("count", "bigint", "count").alias("historical_count"),
        status_category("status").alias("status_category"),
    )


def clean_races(raw: DataFrame) -> DataFrame:
    """Typed calendar: race id, circuit, date and UTC start; unrun races kept."""
    typed = raw.select(
        *_season_round(),
        F.col("raceName").alias("race_name"),
        json_struct("Circuit", CIRCUIT_JSON)["circuitId"].alias("circuit_id"),
        F.try_to_date("date", "yyyy-MM-dd").alias("race_date"),
        F.col("url"),
        F.col("date").alias("__date"),
        F.col("time").alias("__time"),
    )
    start = F.try_to_timestamp(
        F.concat(F.col("__date"), F.lit("T"), F.col("__time")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")
    )
    return typed.select(
        "season", "round", "race_name", "circuit_id", "race_date", "url",
        race_id("season", "round").alias("race_id"),
        F.when(F.col("race_date").isNotNull(), start).alias("race_start_utc"),
    )


def _finished(status: str = "status") -> Column:
    return F.lower(F.col(status)) == F.lit("finished")


def clean_results(raw: DataFrame, races: DataFrame) -> DataFrame:
    """Typed race results; identical repeated raw rows count once."""
    fl = json_struct("FastestLap", FASTEST_LAP_JSON)
    typed = drop_copies(raw).select(
        *_season_round(),
        json_struct("Driver", DRIVER_JSON)["driverId"].alias("driver_id"),
        json_struct("Constructor", CONSTRUCTOR_JSON)["constructorId"].alias("constructor_id"),
        lenient("number", "int").alias("car_number"),
        lenient("grid", "int").alias("grid_position"),
        lenient("position", "int").alias("finish_position"),
        F.col("positionText").alias("finish_position_text"),
        lenient("points", "double").alias("points"),
        lenient("laps", "int").alias("laps_completed"),
        F.col("status").alias("finish_status"),
        _finished().alias("finished_flag"),
        millis_to_duration(json_struct("Time", TIME_JSON)["millis"]).alias("race_time"),
        lenient(fl["lap"], "int").alias("fastest_lap_no"),
        parse_clock_duration(fl["Time"]["time"]).alias("fastest_lap_time"),
        lenient(fl["AverageSpeed"]["speed"], "double").alias("fastest_lap_kph"),
    )
    out = with_race_keys(typed, races)
    return out.select(*RACE_KEYS, *[c for c in typed.columns if c not in RACE_KEYS])


def clean_qualifying(raw: DataFrame, races: DataFrame) -> DataFrame:
    """Typed qualifying; best of the three sessions and the gap to the race's fastest best."""
    typed = drop_copies(raw).select(
        *_season_round(),
        json_struct("Driver", DRIVER_JSON)["driverId"].alias("driver_id"),
        json_struct("Constructor", CONSTRUCTOR_JSON)["constructorId"].alias("constructor_id"),
        lenient("number", "int").alias("car_number"),
        lenient("position", "int").alias("quali_position"),
        parse_clock_duration("Q1").alias("q1_time"),
        parse_clock_duration("Q2").alias("q2_time"),
        parse_clock_duration("Q3").alias("q3_time"),
    ).withColumn("best_quali_time", F.least("q1_time", "q2_time", "q3_time"))
    # One row per race, so the fastest-best table is bounded by the calendar.
    fastest = typed.groupBy("season", "round").agg(F.min("best_quali_time").alias("__pole"))
    out = with_race_keys(typed, races).join(
        F.broadcast(fastest), on=["season", "round"], how="left"
    )
    out = out.withColumn("gap_to_pole", F.col("best_quali_time") - F.col("__pole"))
    return out.select(
        *RACE_KEYS, "driver_id", "constructor_id", "car_number", "quali_position",
        "q1_time", "q2_time", "q3_time", "best_quali_time", "gap_to_pole",
    )


def clean_sprint_results(raw: DataFrame, races: DataFrame) -> DataFrame:
    """Typed sprint results; an empty raw input gives an empty typed table."""
    typed = drop_copies(raw).select(
        *_season_round(),
        json_struct("Driver", DRIVER_JSON)["driverId"].alias("driver_id"),
        json_struct("Constructor", CONSTRUCTOR_JSON)["constructorId"].alias("constructor_id"),
        lenient("grid", "int").alias("grid_position"),
        lenient("position", "int").alias("finish_position"),
        lenient("points", "double").alias("sprint_points"),
        lenient("laps", "int").alias("laps_completed"),
        F.col("status").alias("finish_status"),
        _finished().alias("finished_flag"),
        millis_to_duration(json_struct("Time", TIME_JSON)["millis"]).alias("sprint_time"),
    )
    out = with_race_keys(typed, races)
    return out.select(*RACE_KEYS, *[c for c in typed.columns if c not in RACE_KEYS])


def _clean_standings(raw: DataFrame, entity_json: str, entity_col: str, entity_id: str) -> DataFrame:
    return raw.select(
        strict("season", "int", "season").alias("season"),
        strict("round", "int", "round").alias("final_round"),
        json_struct(entity_col, entity_json)[entity_id].alias(
            "driver_id" if entity_id == "driverId" else "constructor_id"
        ),
        lenient("position", "int").alias("final_position"),
        strict("points", "double", "points").alias("final_points"),
        lenient("wins", "int").alias("season_wins"),
    )


def clean_driver_standings(raw: DataFrame) -> DataFrame:
    """Published final driver standings, one row per driver and season."""
    return _clean_standings(raw, DRIVER_JSON, "Driver", "driverId")


def clean_constructor_standings(raw: DataFrame) -> DataFrame:
    """Published final constructor standings, one row per team and season."""
    return _clean_standings(raw, CONSTRUCTOR_JSON, "Constructor", "constructorId")


def clean_pit_stops(raw: DataFrame, races: DataFrame) -> DataFrame:
    """Typed pit stops; the duration is read only from plain decimal seconds."""
    typed = drop_copies(raw).select(
        *_season_round(),
        F.col("driverId").alias("driver_id"),
        lenient("stop", "int").alias("stop_number"),
        lenient("lap", "int").alias("lap"),
        F.col("time").alias("clock_time"),
        parse_decimal_seconds("duration").alias("stop_duration"),
    )
    out = with_race_keys(typed, races)
    return out.select(*RACE_KEYS, *[c for c in typed.columns if c not in RACE_KEYS])


def _lap_values() -> list[Column]:
    return [
        *_season_round(),
        F.col("driverId").alias("driver_id"),
        strict("lap", "int", "lap").alias("lap"),
        lenient("position", "int").alias("position_at_lap"),
        parse_clock_duration("time").alias("lap_time"),
    ]


def _with_lap_keys(typed: DataFrame, races: DataFrame) -> DataFrame:
    return with_race_keys(typed, races).select(*RACE_KEYS, "driver_id", "lap", "position_at_lap", "lap_time")


def typed_laps(raw: DataFrame, races: DataFrame) -> DataFrame:
    return _with_lap_keys(raw.select(*_lap_values()), races)


def _unusual_lap_text() -> Column:
    """The texts of a raw lap row if its typed values could also come from other texts, else null."""
    numbers = [F.col(c).eqNullSafe(F.col(c).try_cast("int").cast("string")) for c in ("season", "round", "lap", "position")]
    usual = reduce(Column.__and__, numbers) & (F.col("time").isNull() | is_canonical_clock("time"))
    return F.when(~usual, F.struct("season", "round", "lap", "position", "time"))


def clean_lap_times(raw: DataFrame, races: DataFrame) -> DataFrame:
    """Typed lap timing, one row per driver-lap; identical repeated raw rows count once.

    Rows are typed before copies are looked for, as typed rows are smaller to move and compare; those
    written in an unusual way are compared by their texts too. The laps are dealt out by driver, which
    finds copies without a further shuffle and serves all later steps that group or order laps by race
    and driver. No driver has more laps than the calendar has, while one race can hold a tenth of them.
    """
    typed = raw.select(*_lap_values(), _unusual_lap_text().alias("unusual_text"))
    return _with_lap_keys(typed.repartition("driver_id").distinct(), races)


LAP_QUARANTINE_REASONS = ["bad_lap", "bad_time", "bad_position"]


def lap_quarantine_reason(raw: DataFrame) -> Column:
    """First failing rule of a raw lap row, or null for a clean row."""
    bad_lap = F.col("lap").try_cast("int").isNull()
    bad_time = ~F.coalesce(is_clock_text("time"), F.lit(False))
    bad_position = F.col("position").isNotNull() & F.col("position").try_cast("int").isNull()
    return (
        F.when(bad_lap, F.lit("bad_lap"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_position, F.lit("bad_position"))
    )


def split_lap_quarantine(raw: DataFrame, races: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed clean laps, quarantined raw rows with ``reason``), distinct raw rows once each.

    One pass computes the reason; the two outputs are filters of it.
    """
    checked = raw.distinct().withColumn("reason", lap_quarantine_reason(raw))
    quarantined = checked.where(F.col("reason").isNotNull()).select(
        "season", "round", "lap", "driverId", "position", "time", "reason"
    )
    clean = typed_laps(checked.where(F.col("reason").isNull()).drop("reason"), races)
    return clean, quarantined
