import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.operators import (
    add_zscores,
    arg_max,
    arg_min,
    competition_ranks,
    count_distinct_with_null,
    duration_mean,
    duration_median,
    duration_stddev,
    keep_first,
    mid_rank_percentile,
    pairs_within_group,
    upsert,
)


def test_competition_rank_with_ties_and_null(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, 2.0), ("a", 4, 5.0), ("a", 5, None), ("b", 6, 9.0)],
        "g string, id int, v double",
    )
    out = competition_ranks(df, ["g"], "v", rank="r")
    got = {r.id: r.r for r in out.collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: None, 6: 1}


def test_descending_rank(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 30.0), (3, 30.0), (4, 20.0)], "id int, v double")
    got = {r.id: r.r for r in competition_ranks(df, [], "v", descending=True, rank="r").collect()}
    assert got == {1: 4, 2: 1, 3: 1, 4: 3}


def test_mid_rank_percentile_counts_nulls_in_size(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (2, 2.0), (3, 2.0), (4, 5.0), (5, None)], "id int, v double"
    ).withColumn("g", F.lit("x"))
    got = {r.id: r.p for r in mid_rank_percentile(df, ["g"], "v", "p").collect()}
    assert got == {1: 0.2, 2: 0.5, 3: 0.5, 4: 0.8, 5: None}


def test_null_partition_key_is_its_own_partition(spark):
    df = spark.createDataFrame([(None, 1, 3.0), (None, 2, 1.0), ("a", 3, 2.0)], "g string, id int, v double")
    got = {r.id: r.r for r in competition_ranks(df, ["g"], "v", rank="r").collect()}
    assert got == {1: 2, 2: 1, 3: 1}


def test_arg_min_and_max_skip_nulls_and_break_ties(spark):
    df = spark.createDataFrame(
        [("r", "b", 3), ("r", "a", 3), ("r", "c", None), ("r", "d", -1)], "g string, d string, v int"
    )
    row = df.groupBy("g").agg(
        arg_max(F.col("d"), F.col("v"), F.col("d")).alias("mx"),
        arg_min(F.col("d"), F.col("v"), F.col("d")).alias("mn"),
    ).first()
    assert (row.mx, row.mn) == ("a", "d")


def test_arg_min_all_null_is_null(spark):
    df = spark.createDataFrame([("r", "a", None)], "g string, d string, v int")
    assert df.groupBy("g").agg(arg_min(F.col("d"), F.col("v"))).first()[1] is None


def test_keep_first(spark):
    df = spark.createDataFrame([("x", 2023, "B"), ("x", 2022, "A"), ("y", 2024, "C")], "k string, s int, v string")
    got = {r.k: r.v for r in keep_first(df, ["k"], [F.col("s")]).collect()}
    assert got == {"x": "A", "y": "C"}


def test_duration_statistics(spark):
    rows = [(dt.timedelta(seconds=s),) for s in (1, 2, 4, 10)] + [(None,)]
    df = spark.createDataFrame(rows, "d interval day to second")
    r = df.agg(duration_mean(F.col("d")), duration_median(F.col("d")), duration_stddev(F.col("d"))).first()
    assert r[0] == dt.timedelta(seconds=4, microseconds=250000)
    assert r[1] == dt.timedelta(seconds=3)
    assert r[2] == dt.timedelta(seconds=4, microseconds=31128)


def test_count_distinct_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "w string")
    assert df.agg(count_distinct_with_null(F.col("w"))).first()[0] == 2


def test_zscores_null_for_zero_deviation(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)], "k string, x double, y double")
    got = {r.k: (r.x_z, r.y_z) for r in add_zscores(df, ["x", "y"]).collect()}
    assert got["a"][1] is None and got["b"][1] is None
    assert got["a"][0] == pytest.approx(-0.7071067811865475)


def test_pairs_within_group(spark):
    df = spark.createDataFrame(
        [("r1", "b", 1), ("r1", "a", 2), ("r1", "c", 3), ("r2", "a", 1)], "g string, m string, v int"
    )
    got = sorted((r.m_a, r.m_b) for r in pairs_within_group(df, ["g"], "m", ["v"]).collect())
    assert got == [("a", "b"), ("a", "c"), ("b", "c")]


def test_upsert_replaces_and_adds_and_is_idempotent(spark):
    stored = spark.createDataFrame([("k1", 1.0), ("k2", 2.0)], "k string, v double")
    batch = spark.createDataFrame([("k2", 20.0), ("k3", 3.0)], "k string, v double")
    once = upsert(stored, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    expected = {"k1": 1.0, "k2": 20.0, "k3": 3.0}
    assert {r.k: r.v for r in once.collect()} == expected
    assert {r.k: r.v for r in twice.collect()} == expected
    assert twice.count() == 3
