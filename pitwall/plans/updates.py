"""Merging newly landed rows into a stored lake table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pitwall.operators.merge import upsert
from pitwall.sources.lake import Lake

MERGED_COLUMNS = [
    "race_id", "driver_id", "season", "round", "points", "finish_position", "finish_status",
    "finished_flag",
]
RESULT_KEYS = ["race_id", "driver_id"]


def merge_into(lake: Lake, layer: str, name: str, batch: DataFrame,
               keys: Sequence[str] = RESULT_KEYS) -> DataFrame:
    """Upsert ``batch`` into the stored table by ``keys`` and commit the result as its
    new version.  Rerunning with the same batch commits identical content."""
    stored = lake.read(layer, name)
    merged = upsert(stored, batch.select(*stored.columns), keys)
    return lake.write(merged, layer, name)
