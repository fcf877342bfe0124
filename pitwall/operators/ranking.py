"""Null-aware ranks that scale with the number of distinct values, not rows.

A window ``rank()`` sorts every row of a partition in one task; a partition
such as "all pit stops ever made at one circuit" grows with the data.  Here a
rank is computed from a histogram instead: rows are first counted per
(partition, value) - a map-side combined aggregation - and the running counts
are taken over those distinct values only.  The rows are then joined back to
the histogram, which Spark broadcasts when it is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _look_up(df: DataFrame, histogram: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add the histogram's further columns to the rows with its keys and value.

    Rows without value find nothing; a hash of the whole row spreads them over all tasks.
    """
    by_value = F.xxhash64(value)
    spread = F.when(F.col(value).isNull(), F.xxhash64(*df.columns)).otherwise(by_value)
    left = df.withColumn("__spread", spread).alias("__l")
    right = histogram.withColumn("__spread", by_value).alias("__r")
    cond = [F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) for k in keys]
    cond += [F.col(f"__l.{k}") == F.col(f"__r.{k}") for k in (value, "__spread")]
    extra = [c for c in histogram.columns if c not in (*keys, value)]
    return left.join(right, cond, "left").select(
        *[F.col(f"__l.{c}") for c in df.columns], *[F.col(f"__r.{c}") for c in extra]
    )


def competition_ranks(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    *,
    descending: bool = False,
    rank: str = "rank",
    at_or_before: str | None = None,
    partition_size: str | None = None,
    count_from: DataFrame | None = None,
) -> DataFrame:
    """Add the competition rank (1, 2, 2, 4) of ``value`` within ``partition_by``.

    A null value gets a null rank and is not counted in anyone's rank.  Null
    partition keys form their own partition, as in a window.

    Optional extra columns: ``at_or_before`` counts the non-null values that
    rank at or before the row's value (ties included), and ``partition_size``
    counts every row of the partition, null values included.  Both are null
    for a null value.

    To add several ranks to the same rows, give those rows without any rank as
    ``count_from``; else each rank's histogram repeats the work of the ranks before.
    """
    keys = list(partition_by)
    counted = (df if count_from is None else count_from).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order)
    before = F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    upto = F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cols = [*keys, value, (F.coalesce(before, F.lit(0)) + 1).alias(rank)]
    if at_or_before:
        cols.append(upto.alias(at_or_before))
    if partition_size:
        cols.append(F.sum("__n").over(Window.partitionBy(*keys)).alias(partition_size))
    histogram = counted.select(*cols).where(F.col(value).isNotNull())
    return _look_up(df, histogram, keys, value)


def mid_rank_percentile(
    df: DataFrame, partition_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name`` = mid-rank of ties / partition size, null for a null value.

    The mid-rank of a tie is the mean of its lowest and highest ordinal rank,
    that is (competition rank + count of values at or before) / 2; the
    partition size counts null values too.
    """
    ranked = competition_ranks(
        df, partition_by, value, rank="__r", at_or_before="__le", partition_size="__size"
    )
    pct = ((F.col("__r") + F.col("__le")) / 2) / F.col("__size")
    return ranked.withColumn(name, pct).drop("__r", "__le", "__size")


def ordinal_rank(df: DataFrame, partition_by: Sequence[str], *order, name: str) -> DataFrame:
    """Add 1..N within ``partition_by`` by ``order``; give a total order to avoid arbitrary ties."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))
