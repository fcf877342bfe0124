"""Intermediate tables in the folder that all executors share.

A stored table cuts the lineage: after the loss of an executor, later steps read the table
again instead of repeating the steps before it, and see the same rows as before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.lake import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The full address of a new folder under the shared folder; nothing else uses it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/pitwall-llm/{name}-{uuid.uuid4().hex}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(path).toString()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once and return them as read from the written table."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
