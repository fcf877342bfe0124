"""Pace ratings against a direct solution of the same equations, on made-up times."""

import datetime as dt
import math
import random

import numpy as np

from pitwall.operators.graphs import linked_groups, potentials
from pitwall.plans.ratings import pace_ratings
from pitwall.schemas import SILVER_DDL, struct_type
from pitwall.sources.scratch import Scratch


def direct(rows):
    """Least squares with a column for each driver and for each team in a race."""
    drivers = sorted({row[2] for row in rows})
    cars = sorted({row[:2] for row in rows})
    table = np.zeros((len(rows), len(drivers) + len(cars)))
    for n, (race, team, driver, _) in enumerate(rows):
        table[n, drivers.index(driver)] = table[n, len(drivers) + cars.index((race, team))] = 1
    solved, *_ = np.linalg.lstsq(table, np.log([row[3] for row in rows]), rcond=None)
    return dict(zip(drivers, solved, strict=False))


def test_pace_ratings_equal_a_direct_solution(spark):
    rng = random.Random(6)
    groups = [["a", "b", "c", "d", "e"], ["m", "n", "o"], ["solo"]]
    rows = []
    for race in range(12):
        for number, group in enumerate(groups):
            drawn = rng.sample(group, min(len(group), 3 if race == 0 else 2))
            rows += [(f"r{race}", f"team{number}", driver, round(rng.uniform(70, 90), 3)) for driver in drawn]
    typed = [
        {"race_id": race, "constructor_id": team, "driver_id": driver, "best_quali_time": dt.timedelta(seconds=time)}
        for race, team, driver, time in [*rows, ("r1", "team9", "untimed", 0)]
    ] + [{"race_id": "r1", "driver_id": "untimed"}]
    schema = struct_type(SILVER_DDL["qualifying"])
    qualifying = spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in typed], schema)
    with Scratch(spark) as scratch:
        found = {row.driver_id: row for row in pace_ratings(qualifying, scratch).collect()}
    expected = direct(rows)
    assert set(found) == {driver for group in groups for driver in group}
    for group in groups:
        middle = sum(expected[driver] for driver in group) / len(group)
        for driver in group:
            assert found[driver].linked_group == group[0]
            assert math.isclose(found[driver].pace_factor, math.exp(expected[driver] - middle), rel_tol=1e-9)
        assert math.isclose(math.prod(found[driver].pace_factor for driver in group), 1, rel_tol=1e-9)
    assert found["solo"].n_compared == 0 and found["m"].n_compared == sum(row[2] == "m" for row in rows)


def test_no_round_brings_the_nodes_to_the_driver(spark):
    plans = []

    class Watched(Scratch):
        def stored(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().stored(df)

    nodes = spark.createDataFrame([("a", 1.0, 0.5), ("b", 1.0, -0.5)], "node string, weight double, pull double")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "node string, other string, weight double")
    with Watched(spark) as scratch:
        nodes, edges = scratch.stored(nodes), scratch.stored(edges)
        assert {row.linked_group for row in linked_groups(nodes, edges, scratch).collect()} == {"a"}
        found = {row.node: row.x for row in potentials(nodes, edges, scratch).collect()}
    assert abs(found["a"] - found["b"] - 0.5) < 1e-12
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
