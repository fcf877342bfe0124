"""Row selection within groups: keep-first and arg-extreme.

Both run as aggregations or top-1 windows, which Spark computes partially on
the map side, so a group never has to arrive whole in one task before being
reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    Give ``order`` enough columns to make it total, or the kept row is arbitrary.
    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so each map task forwards at most one row per key.
    """
    rn = "__keep_first_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def arg_min(payload: Column, value: Column, *tiebreak: Column) -> Column:
    """Aggregate: ``payload`` of the row with the smallest non-null ``value``.

    Ties go to the smallest ``tiebreak``.  Rows with a null value never win;
    the result is null when every value is null.
    """
    ordering = F.when(value.isNotNull(), F.struct(value, *tiebreak))
    return F.min_by(F.when(value.isNotNull(), payload), ordering)


def arg_max(payload: Column, value: Column, *tiebreak: Column) -> Column:
    """Aggregate: ``payload`` of the row with the largest non-null numeric ``value``.

    Ties go to the smallest ``tiebreak``.
    """
    return arg_min(payload, -value, *tiebreak)
