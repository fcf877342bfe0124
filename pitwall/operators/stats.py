"""Aggregate statistics: exact duration statistics, distinct counts, z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_to_micros, micros_to_duration


def duration_sum(d: Column) -> Column:
    """Sum of a duration column, exact; null when there is no non-null value."""
    return micros_to_duration(F.sum(duration_to_micros(d)))


def duration_mean(d: Column) -> Column:
    """Mean of a duration column, truncated to whole microseconds."""
    micros = duration_to_micros(d)
    mean = F.sum(micros).cast("decimal(38,0)") / F.count(micros)
    return micros_to_duration(mean.cast("bigint"))


def duration_median(d: Column) -> Column:
    """Interpolated median of a duration column, truncated to whole microseconds.

    Exact: the aggregate keeps a count per distinct value, so its size grows with
    the value resolution of the group, not with its row count.
    """
    return micros_to_duration(F.floor(F.median(duration_to_micros(d))))


def duration_stddev(d: Column) -> Column:
    """Sample standard deviation of a duration column, truncated to microseconds."""
    return micros_to_duration(F.stddev_samp(duration_to_micros(d)).cast("bigint"))


def count_distinct_with_null(c: Column) -> Column:
    """Exact distinct count in which null counts as one more value when present."""
    return F.count_distinct(c) + F.max(c.isNull().cast("int"))


def exact_sum(c: Column, scale: int = 6) -> Column:
    """Sum of a double column in decimal arithmetic, so that its value does not
    depend on the order in which partitions are combined; 0 when all are null."""
    total = F.sum(c.cast(f"decimal(38,{scale})"))
    return F.coalesce(total, F.lit(0).cast(f"decimal(38,{scale})")).cast("double")


def add_zscores(df: DataFrame, columns: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add ``<c>_z`` = (c - mean) / sample std over the whole table, per column.

    The whole-table moments are one aggregated row, joined to every row by
    broadcast.  A null value, or a null or zero deviation, gives a null z-score.
    """
    moments = df.agg(
        *[F.avg(c).alias(f"__mean_{c}") for c in columns],
        *[F.stddev_samp(c).alias(f"__std_{c}") for c in columns],
    )
    out = df.crossJoin(F.broadcast(moments))
    for c in columns:
        std = F.col(f"__std_{c}")
        z = F.when(std != 0, (F.col(c) - F.col(f"__mean_{c}")) / std)
        out = out.withColumn(f"{c}{suffix}", z)
    return out.drop(*[f"__mean_{c}" for c in columns], *[f"__std_{c}" for c in columns])
