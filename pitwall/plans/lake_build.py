"""The whole batch job: raw tables to every lake layer, reports and catalog views."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import catalog, reports
from pitwall.plans.lake_tables import LAYER_TABLES, LakeTables
from pitwall.sources.lake import Lake
from pitwall.sources.raw import RawTables


def build_lake(spark: SparkSession, raw_dir: str, lake: Lake,
               on_stored: Callable[[str, str], None] | None = None) -> list[tuple[str, str]]:
    """Write every typed table, fact and mart, then the CSV reports and catalog views.

    Each table is committed atomically (see ``Lake``) and read back for the
    tables built from it, so a stop at any point leaves every table either at
    its previous version or complete, and a rerun rebuilds every table to the
    same content.  ``on_stored(layer, name)`` is called after each commit.
    Returns the (layer, name) of the stored tables in build order.
    """
    tables = LakeTables(RawTables(spark, raw_dir), lake, store=True, on_stored=on_stored)
    built = []
    for layer, names in LAYER_TABLES.items():
        for name in names:
            tables.get(layer, name)
            built.append((layer, name))
    reports.write_reports(lake)
    catalog.register_catalog_views(lake)
    return built


def table_row_counts(lake: Lake, tables: list[tuple[str, str]]) -> DataFrame:
    """(layer, table_name, n_rows) of stored tables, counted by Spark."""
    parts = [
        lake.read(layer, name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows"
        )
        for layer, name in tables
    ]
    return reduce(DataFrame.unionByName, parts)
