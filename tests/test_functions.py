import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.functions import (
    duration_to_millis,
    json_struct,
    parse_clock_duration,
    parse_decimal_seconds,
    race_id,
    status_category,
    strict,
)


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clock_text_parses_exactly(spark):
    df = _one_col(spark, ["1:31.295", "31.295", "1:23:45.678", "1:02.026", " 1:02.026\t"])
    got = [r[0] for r in df.select(duration_to_millis(parse_clock_duration("v"))).collect()]
    assert got == [91295, 31295, 5025678, 62026, 62026]


def test_bad_clock_text_is_null(spark):
    df = _one_col(spark, ["", None, "1:xx", "1:2:3:4", "abc", "-1.5", "1::2"])
    got = [r[0] for r in df.select(parse_clock_duration("v")).collect()]
    assert got == [None] * 7


def test_clock_gives_interval_type(spark):
    df = _one_col(spark, ["1:31.295"]).select(parse_clock_duration("v").alias("d"))
    assert df.schema["d"].dataType.simpleString() == "interval day to second"
    assert df.first()["d"] == dt.timedelta(seconds=91, microseconds=295000)


def test_decimal_seconds_only(spark):
    df = _one_col(spark, ["25.885", "1:02.300", "", None, "7"])
    got = [r[0] for r in df.select(duration_to_millis(parse_decimal_seconds("v"))).collect()]
    assert got == [25885, None, None, None, 7000]


def test_millis_truncate(spark):
    df = spark.createDataFrame([(dt.timedelta(microseconds=90_001_999),)], "d interval day to second")
    assert df.select(duration_to_millis("d")).first()[0] == 90001


def test_race_id_pads_to_two_digits(spark):
    df = spark.createDataFrame([(2023, 5), (2023, 100), (2023, 12)], "s int, r int")
    assert [x[0] for x in df.select(race_id("s", "r")).collect()] == ["2023_05", "2023_100", "2023_12"]


def test_status_categories_first_rule_wins(spark):
    values = ["Finished", "+2 Laps", "Lapped", "Excluded", "Engine damage", "Water leak", None,
              "FINISHED", "+1 Lap", "Spun off", "Illness"]
    got = [r[0] for r in _one_col(spark, values).select(status_category("v")).collect()]
    assert got == ["finished", "lapped", "other", "disqualified", "accident", "mechanical", "other",
                   "finished", "lapped", "accident", "other"]


def test_strict_cast_fails_the_job(spark):
    with pytest.raises(Exception, match="cannot read season"):
        _one_col(spark, ["2023", "x"]).select(strict("v", "int", "season")).collect()


def test_strict_cast_passes_null_and_numbers(spark):
    got = _one_col(spark, ["2023", None, " 7 "]).select(strict("v", "int", "season")).collect()
    assert [r[0] for r in got] == [2023, None, 7]


def test_malformed_json_fails_the_job(spark):
    with pytest.raises(Exception):
        _one_col(spark, ['{"driverId": "a"}', "{bad"]).select(
            json_struct("v", "driverId string")["driverId"]
        ).collect()


def test_json_fields(spark):
    df = _one_col(spark, ['{"driverId": "a", "code": "X"}', None])
    got = df.select(json_struct(F.col("v"), "driverId string")["driverId"]).collect()
    assert [r[0] for r in got] == ["a", None]
