"""Key-based merge (upsert) of a batch into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` replace stored rows with the same key; other stored rows stay.

    ``batch`` must hold at most one row per key.  Running the merge again with
    the same batch gives the same table, so a retried merge is harmless.
    Both sides are shuffled on the key once (anti-join), then concatenated.
    """
    batch = batch.select(*stored.columns)
    kept = stored.join(batch.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(batch)
