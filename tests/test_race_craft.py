"""Gaps, stints and forecasts on small made-up races."""

import datetime as dt
import random

import numpy as np
from pitwall.plans.forecast import finish_forecast
from pitwall.schemas import SILVER_DDL, struct_type


def typed(spark, name, rows):
    schema = struct_type(SILVER_DDL[name])
    return spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in rows], schema)


def laps(spark, times):
    """Lap rows of one race from seconds by driver; None is a lap without time, a missing one has no row."""
    return typed(spark, "lap_times", [
        {"race_id": "r", "driver_id": driver, "lap": lap, "lap_time": None if s is None else dt.timedelta(seconds=s)}
        for driver, by_lap in times.items() for lap, s in by_lap.items()
    ])


def season_of_results(rng, altered=()):
    """Two seasons of a field whose order mostly repeats; the races of ``altered`` end in another order."""
    rows = []
    for season in (2022, 2023):
        for number in range(1, 9):
            race = {"race_id": f"{season}_{number:02d}", "season": season, "round": number, "race_date": dt.date(season, number, 1)}
            strength = {driver: driver + rng.gauss(0, 2) for driver in range(12)}
            grid = sorted(strength, key=lambda driver: strength[driver] + rng.gauss(0, 3))
            finish = sorted(strength, key=strength.get, reverse=race["race_id"] in altered)
            rows += [{**race, "driver_id": f"d{driver}", "constructor_id": f"t{driver // 2}", "grid_position": grid.index(driver) + 1,
                      "finish_position": finish.index(driver) + 1} for driver in strength]
    return rows


def test_forecasts_only_use_what_was_known(spark):
    none = typed(spark, "qualifying", [])
    rows = season_of_results(random.Random(4))
    first = {(row.race_id, row.driver_id): row.predicted_finish for row in finish_forecast(typed(spark, "results", rows), none).collect()}
    assert len(first) == 96 and min(first.values()) >= 1
    changed = season_of_results(random.Random(4), altered=("2023_05", "2023_07"))
    second = {(row.race_id, row.driver_id): row.predicted_finish for row in finish_forecast(typed(spark, "results", changed), none).collect()}
    same = {race for race in {race for race, _ in first} if all(second[key] == first[key] for key in first if key[0] == race)}
    assert same == {f"2023_0{n}" for n in range(1, 6)}
    errors = [[], [], []]
    for row in rows:
        if row["season"] == 2023:
            for error, guess in zip(errors, (first[row["race_id"], row["driver_id"]], row["grid_position"], 6.5), strict=True):
                error.append((guess - row["finish_position"]) ** 2)
    assert sum(errors[0]) < min(sum(errors[1]), sum(errors[2]))


def test_forecast_without_earlier_season_is_mid_field(spark):
    rows = [row for row in season_of_results(random.Random(4)) if row["season"] == 2023]
    found = finish_forecast(typed(spark, "results", rows), typed(spark, "qualifying", []))
    assert {row.predicted_finish for row in found.collect()} == {6.5}
    assert finish_forecast(typed(spark, "results", []), typed(spark, "qualifying", [])).count() == 0
