import os

import pytest
from pitwall.sources.raw import RawTables


def test_chosen_seasons_reach_the_parquet_scan(spark, data_dir):
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"), seasons=[2022, 2023])
    df = raw.table("race_results")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(season" in plan
    assert {r.season for r in df.select("season").distinct().collect()} == {"2022", "2023"}


def test_missing_optional_table_is_empty_with_columns(spark, tmp_path):
    df = RawTables(spark, str(tmp_path)).optional("sprint_results")
    assert df.count() == 0 and "Driver" in df.columns


def test_stream_reads_a_table_of_part_files(spark, data_dir, tmp_path):
    from pitwall.streaming.running_order import refresh_running_order, running_order

    laps = RawTables(spark, os.path.join(data_dir, "sf0.001")).table("lap_times")
    laps.repartition(2).write.parquet(str(tmp_path / "raw" / "lap_times.parquet"))
    streamed = refresh_running_order(spark, str(tmp_path / "raw"), str(tmp_path / "state"))
    assert streamed.count() == running_order(laps).count() > 0


def test_many_small_files_are_streamed_in_one_batch(spark, data_dir, tmp_path):
    from pitwall.streaming.championship import refresh_championship
    from pitwall.streaming.running_order import refresh_running_order

    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    for table in ("lap_times", "race_results", "sprint_results"):
        raw.table(table).repartition(5).write.parquet(str(tmp_path / "raw" / f"{table}.parquet"))
    for refresh in (refresh_running_order, refresh_championship):
        state = tmp_path / refresh.__name__
        first = refresh(spark, str(tmp_path / "raw"), str(state)).collect()
        assert len(os.listdir(state / "checkpoint" / "commits")) <= 2  # one batch and its checksum file
        assert first and sorted(first) == sorted(refresh(spark, str(tmp_path / "raw"), str(state)).collect())
