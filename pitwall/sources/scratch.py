"""Tables that a job needs only while it runs, in the folder that all executors share.

Iterative jobs write the table of each step and go on from the written rows: the plan stays short,
and after the loss of an executor no earlier step runs again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.lake import shared_dir


class Scratch:
    """A new folder of its own; ``with Scratch(spark) as scratch`` removes it at the end."""

    def __init__(self, spark: SparkSession) -> None:
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/pitwall-scratch/{uuid.uuid4().hex}")
        self._files = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.folder = self._files.makeQualified(self._path).toString()
        self.written = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.delete(self._path, True)

    def stored(self, df: DataFrame) -> DataFrame:
        """Write the rows once and return them as read from the written table."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.option("compression", "zstd").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
