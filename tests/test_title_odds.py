"""Chances of the title against all possible rests of a season."""

import tracemalloc
from itertools import product

import numpy as np

from pitwall.plans.title_odds import chances, title_odds
from pitwall.schemas import SILVER_DDL, struct_type


def typed(spark, name, rows):
    schema = struct_type(SILVER_DDL[name])
    return spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in rows], schema)


def race(season, number, **points):
    return [{"race_id": f"{season}_{number:02d}", "season": season, "round": number, "driver_id": driver, "points": p if p is None else float(p)} for driver, p in points.items()]


def test_chances_are_near_those_over_all_rests(spark):
    before = [race(2022, 1, a=3, b=8, old=25), race(2022, 2, old=25)]
    now = [race(2023, 1, a=10, b=6.5), race(2023, 2, a=0, b=3.5, c=None)]
    sprint = [{**row, "sprint_points": row["points"]} for row in race(2023, 2, b=1, a=1)]
    races = [{"season": season, "round": n} for season, last in ((2022, 2), (2023, 4)) for n in range(1, last + 1)]
    found = title_odds(typed(spark, "results", sum(before + now, [])), typed(spark, "sprint_results", sprint), typed(spark, "races", races))
    rows = {(row.race_id, row.driver_id): tuple(row)[2:] for row in found.collect()}
    assert rows["2022_02", "old"] == (50, 0, 1) and rows["2022_02", "a"] == (3, 0, 0)
    assert not any(driver == "old" for race_id, driver in rows if race_id > "2023")

    past = [(3, 8, 0), (0, 0, 0), (10, 6.5, 0), (1, 4.5, 0)]
    exact = [0.0] * 3
    for rest in product(past, repeat=2):
        totals = [sum(points) for points in zip((11, 11, 0), *rest, strict=True)]
        first = [total == max(totals) for total in totals]
        exact = [chance + is_first / sum(first) / 16 for chance, is_first in zip(exact, first, strict=True)]
    for driver, chance, points in zip("abc", exact, (11, 11, 0), strict=True):
        so_far, remaining, estimate = rows["2023_02", driver]
        assert (so_far, remaining) == (points, 2) and abs(estimate - chance) < 0.02


def test_no_results_no_chances(spark):
    assert title_odds(*(typed(spark, name, []) for name in ("results", "sprint_results", "races"))).count() == 0


def test_large_fields_are_drawn_in_small_blocks():
    tracemalloc.start()
    won = chances(np.zeros(50_000), np.ones((2, 50_000)), remaining=1, seed=0, draws=1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert abs(won.sum() - 1) < 1e-9 and peak < 200e6
