"""The Parquet lake: layered tables with atomic, never-destructive commits.

Layout: ``<root>/<layer>/<table>/version-<millis>-<id>/``.  A write goes to a
fresh version folder and is marked committed (``_COMMITTED``) only after
Spark's job commit returned, so readers never see a half-written table - a
stopped build leaves at most an uncommitted folder that nobody reads.  The
newest committed version is the table.  Old versions are kept, as snapshots;
nothing is ever deleted.

Works on any Hadoop-compatible file system (local, HDFS, object stores).
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "intermediate", "marts", "reports", "quarantine")
COMMIT_MARKER = "_COMMITTED"
LAKE_DIR_SETTING = "pitwall.lake.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output: ``spark.checkpoint.dir``.

    Falls back to the SQL warehouse folder, which is also shared storage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def default_lake_root(spark: SparkSession, raw_dir: str) -> str:
    """Lake folder for a raw-data folder: one per raw folder under ``pitwall.lake.dir``
    if set, else under the shared folder."""
    base = spark.conf.get(LAKE_DIR_SETTING, None) or f"{shared_dir(spark)}/pitwall-lake"
    tag = hashlib.sha1(os.path.abspath(raw_dir).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{os.path.basename(raw_dir.rstrip('/'))}-{tag}"


class Lake:
    """Tables addressed by ``(layer, name)`` under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def for_raw(cls, spark: SparkSession, raw_dir: str) -> Lake:
        return cls(spark, default_lake_root(spark, raw_dir))

    # -- catalog -----------------------------------------------------------
    def database(self, layer: str) -> str:
        """The catalog database of a layer. Each lake has its own, named after its folder."""
        return re.sub(r"\W", "_", f"{os.path.basename(self.root)}_{layer}").lower()

    def view_name(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    # -- paths -------------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown lake layer {layer!r}; expected one of {LAYERS}")
        return f"{self.root}/{layer}/{name}"

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _committed(self, path: str) -> bool:
        return self._fs.exists(self._Path(f"{path}/{COMMIT_MARKER}"))

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder of the newest committed version, or None."""
        base = self.table_dir(layer, name)
        for version in reversed(self._children(base)):
            if version.startswith("version-") and self._committed(f"{base}/{version}"):
                return f"{base}/{version}"
        return None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def tables(self) -> list[tuple[str, str, str]]:
        """Every committed table as (layer, name, path)."""
        out = []
        for layer in self._children(self.root):
            if layer not in LAYERS:
                continue
            for name in self._children(f"{self.root}/{layer}"):
                path = self.current_path(layer, name)
                if path:
                    out.append((layer, name, path))
        return out

    # -- writing -----------------------------------------------------------
    def _new_version(self, layer: str, name: str) -> str:
        stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        return f"{self.table_dir(layer, name)}/version-{stamp}"

    def _commit(self, path: str) -> None:
        self._fs.create(self._Path(f"{path}/{COMMIT_MARKER}"), False).close()

    @contextmanager
    def _open_files(self) -> Iterator[None]:
        """Let a task write to several folders at once, instead of sorting all its rows by folder first."""
        conf = self.spark.conf
        before = conf.get(OPEN_FILES_SETTING, None)
        conf.set(OPEN_FILES_SETTING, OPEN_FILES)
        try:
            yield
        finally:
            conf.unset(OPEN_FILES_SETTING) if before is None else conf.set(OPEN_FILES_SETTING, before)

    def write(self, df: DataFrame, layer: str, name: str,
              partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the new version of the table (zstd Parquet) and read it back."""
        path = self._new_version(layer, name)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            with self._open_files():
                writer.partitionBy(*partition_by).parquet(path)
        else:
            writer.parquet(path)
        self._commit(path)
        return self.spark.read.parquet(path).select(*df.columns)

    def write_csv(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as a CSV report with a header; returns the version folder.

        Row order is kept: a sorted DataFrame is written as range-ordered part files.
        """
        path = self._new_version("reports", name)
        df.write.mode("errorifexists").option("header", True).csv(path)
        self._commit(path)
        return path

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed table {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)
