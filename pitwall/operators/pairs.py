"""Unordered pairs of members that share a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_group(
    df: DataFrame, group_keys: Sequence[str], member: str, values: Sequence[str]
) -> DataFrame:
    """Each unordered pair of members of a group once, as ``<member>_a < <member>_b``.

    Output columns: the group keys, ``<member>_a``, ``<member>_b`` and ``<v>_a``,
    ``<v>_b`` for every value column.  This is an equi-join on the group keys
    with a residual ``a < b``, so its output has k(k-1)/2 rows for a group of k
    members: meant for small groups such as the cars of one team in one race.
    """
    keys = list(group_keys)
    a = df.select(*keys, F.col(member).alias(f"{member}_a"), *[F.col(v).alias(f"{v}_a") for v in values])
    b = df.select(*keys, F.col(member).alias(f"{member}_b"), *[F.col(v).alias(f"{v}_b") for v in values])
    return a.join(b, on=keys, how="inner").where(F.col(f"{member}_a") < F.col(f"{member}_b"))
