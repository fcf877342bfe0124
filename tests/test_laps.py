"""Cleaning of lap rows on small made-up tables."""

from pitwall.plans import silver
from pitwall.schemas import RAW_COLUMNS


def test_only_laps_with_equal_texts_are_copies(spark, capsys):
    rows = [
        ("2020", "1", "1", "a", "3", "1:30.000"), ("2020", "1", "1", "a", "3", "1:30.000"),  # a copy
        ("2020", "1", "2", "a", "3", "1:75.000"), ("2020", "1", "2", "a", "3", "2:15.000"),
        ("2020", "1", "3", "a", None, None), ("2020", "1", "3", "a", None, ""), ("2020", "1", "3", "a", "x", ""),
        ("2020", "1", "4", "a", "3", "59.5"), ("2020", "01", "4", "a", "3", "59.5"), ("2020", "1", "4", "a", "3", "59.5"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["season", "round", "lap", "driverId", "position", "time"]))
    calendar = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in RAW_COLUMNS["races"]))
    laps = silver.clean_lap_times(raw, silver.clean_races(calendar))
    assert sorted(row.lap for row in laps.collect()) == [1, 2, 2, 3, 3, 3, 4, 4]
    laps.explain()
    assert "hashpartitioning(driver_id" in capsys.readouterr().out  # typed rows are moved, not texts
