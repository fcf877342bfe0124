"""Each check finds a fault planted in otherwise clean rows."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pitwall.plans.lake_tables import LakeTables
from pitwall.plans.quality import unique_keys
from pitwall.schemas import RAW_COLUMNS
from pitwall.sources.raw import RawTables


def test_rows_that_contradict_each_other_are_reported(spark, data_dir, tmp_path):
    """A made-up second time for some laps must not vanish with the repeated rows."""
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    for name in RAW_COLUMNS:
        table = raw.table(name)
        if name == "lap_times":
            table = table.unionByName(table.where("lap = '3'").limit(5).withColumn("time", F.lit("9:59.999")))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = unique_keys(LakeTables(RawTables(spark, str(tmp_path))))
    assert found.where("table_name = 'lap_times'").count() == 5
