"""Raw (bronze) tables: one Parquet file or folder per table, every column text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from pitwall.schemas import RAW_COLUMNS


def conform(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` as text, adding absent ones as null.

    Raw pages may omit a key everywhere; the declared columns are always present.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in columns
        ]
    )


class RawTables:
    """Reads raw tables named ``<raw_dir>/<name>.parquet``.

    ``seasons`` restricts every table with a season column to those seasons;
    the filter reaches the Parquet scan (and prunes ``season=YYYY`` folders
    when the raw tables are laid out that way).
    """

    def __init__(self, spark: SparkSession, raw_dir: str, seasons: list[int] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.seasons = [str(s) for s in seasons] if seasons else None

    def _chosen(self, df: DataFrame) -> DataFrame:
        if self.seasons is None or "season" not in df.columns:
            return df
        return df.where(F.col("season").isin(self.seasons))

    def path(self, name: str) -> str:
        return f"{self.raw_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The raw table with its declared columns."""
        df = self.spark.read.parquet(self.path(name))
        return self._chosen(conform(df, RAW_COLUMNS[name]) if name in RAW_COLUMNS else df)

    def optional(self, name: str) -> DataFrame:
        """Like ``table``, but a missing table or one without columns has no rows."""
        columns = RAW_COLUMNS[name]
        empty = self.spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return empty
        if not df.columns:
            return empty
        return self._chosen(conform(df, columns))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_COLUMNS:
            return self.table(name)
        raise AttributeError(name)
