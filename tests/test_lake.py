import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pitwall.sources.lake import OPEN_FILES_SETTING


def test_write_read_newest_version(spark, lake):
    lake.write(spark.range(3), "silver", "t")
    lake.write(spark.range(5), "silver", "t")
    assert lake.read("silver", "t").count() == 5
    assert [name for _, name, _ in lake.tables()] == ["t"]


def test_uncommitted_version_is_invisible(spark, lake):
    lake.write(spark.range(3), "silver", "t")
    # A version folder without the commit marker, as a stopped write leaves it.
    spark.range(7).write.parquet(f"{lake.table_dir('silver', 't')}/version-9999999999999-stopped")
    assert lake.read("silver", "t").count() == 3


def test_partitioned_write_keeps_column_order(spark, lake):
    df = spark.createDataFrame([(2023, "a", 1)], "season int, k string, v int")
    assert lake.write(df, "silver", "p", partition_by=["season"]).columns == ["season", "k", "v"]


def test_partitioned_tables_are_written_without_sorting(spark, lake, monkeypatch):
    seen, parquet = [], DataFrameWriter.parquet

    def watched(self, *args, **kwargs):
        seen.append(spark.conf.get(OPEN_FILES_SETTING))
        return parquet(self, *args, **kwargs)

    before = spark.conf.get(OPEN_FILES_SETTING)
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    rows = spark.range(100).selectExpr("id", "id % 7 AS season")
    stored = lake.write(rows, "silver", "results", partition_by=["season"])
    assert int(seen[0]) > 0 and spark.conf.get(OPEN_FILES_SETTING) == before
    assert sorted(map(tuple, stored.collect())) == [(n, n % 7) for n in range(100)]
