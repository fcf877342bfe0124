"""Entry points: one function per query, each taking ``(spark, raw_dir)``.

``raw_dir`` holds the raw tables as ``<name>.parquet``.  A job composes its
plan from the raw tables, writes the table it produces to the lake (see
``pitwall.sources.lake``; by default a folder per raw-data folder under the
session's shared ``spark.checkpoint.dir``) and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import careers, catalog, forecast, insights, quality, race_craft, ratings, refetch, reports, silver, title_odds as titles
from pitwall.plans.lake_tables import LakeTables
from pitwall.sources.csv_export import export_csv
from pitwall.sources.lake import Lake
from pitwall.sources.raw import RawTables
from pitwall.sources.scratch import Scratch


def _tables(spark: SparkSession, raw_dir: str) -> LakeTables:
    return LakeTables(RawTables(spark, raw_dir))


def _lake(spark: SparkSession, raw_dir: str) -> Lake:
    return Lake.for_raw(spark, raw_dir)


def _publish(spark: SparkSession, raw_dir: str, layer: str, name: str,
             table: str | None = None) -> DataFrame:
    """Build one lake table from the raw tables, store it and return the stored rows."""
    t = _tables(spark, raw_dir)
    return _lake(spark, raw_dir).write(t.get(layer, table or name), layer, name)


# -- typed tables -----------------------------------------------------------
def clean_seasons(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "seasons")


def clean_circuits(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "circuits")


def clean_drivers(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "drivers")


def clean_constructors(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "constructors")


def clean_status(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "status")


def clean_races(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "races")


def clean_results(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "results")


def clean_qualifying(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "qualifying")


def clean_sprint_results(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "sprint_results")


def clean_driver_standings(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "driver_standings")


def clean_constructor_standings(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "constructor_standings")


def clean_pit_stops(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "pit_stops")


def clean_lap_times(spark, raw_dir):
    return _publish(spark, raw_dir, "silver", "lap_times")


def quarantine_lap_times(spark, raw_dir):
    """Split raw laps into typed clean laps and a quarantine; returns the quarantine."""
    t = _tables(spark, raw_dir)
    lake = _lake(spark, raw_dir)
    clean, quarantined = silver.split_lap_quarantine(
        t.raw.table("lap_times"), t.silver("races")
    )
    stored = lake.write(quarantined, "quarantine", "lap_times")
    lake.write(clean, "silver", "lap_times", partition_by=["season"])
    return stored


# -- derived facts ------------------------------------------------------------
def race_facts(spark, raw_dir):
    return _publish(spark, raw_dir, "intermediate", "race_facts")


def driver_race_performance(spark, raw_dir):
    return _publish(spark, raw_dir, "intermediate", "driver_race_performance")


def constructor_race_performance(spark, raw_dir):
    return _publish(spark, raw_dir, "intermediate", "constructor_race_performance")


def lap_pace_normalized(spark, raw_dir):
    return _publish(spark, raw_dir, "intermediate", "lap_pace_normalized")


def pit_stop_efficiency(spark, raw_dir):
    return _publish(spark, raw_dir, "intermediate", "pit_stop_efficiency")


def qualifying_vs_race(spark, raw_dir):
    return _publish(spark, raw_dir, "intermediate", "qualifying_vs_race")


def driver_form(spark, raw_dir):
    return _publish(spark, raw_dir, "intermediate", "driver_form")


def championship_state(spark, raw_dir):
    return _publish(spark, raw_dir, "intermediate", "championship_state")


# -- marts --------------------------------------------------------------------
def championship_progression(spark, raw_dir):
    return _publish(spark, raw_dir, "marts", "championship_progression")


def teammate_h2h(spark, raw_dir):
    return _publish(spark, raw_dir, "marts", "teammate_h2h")


def circuit_difficulty_index(spark, raw_dir):
    return _publish(spark, raw_dir, "marts", "circuit_difficulty_index")


def pit_crew_ranking(spark, raw_dir):
    return _publish(spark, raw_dir, "marts", "pit_crew_ranking")


def driver_overperformance(spark, raw_dir):
    return _publish(spark, raw_dir, "marts", "driver_overperformance")


def dnf_analysis(spark, raw_dir):
    return _publish(spark, raw_dir, "marts", "dnf_analysis")


def pace_evolution(spark, raw_dir):
    return _publish(spark, raw_dir, "marts", "pace_evolution")


def race_narrative(spark, raw_dir):
    return _publish(spark, raw_dir, "marts", "race_narrative")


def season_summary(spark, raw_dir):
    return _publish(spark, raw_dir, "marts", "season_summary")


# -- reports --------------------------------------------------------------------
def _report(spark, raw_dir, report: str) -> DataFrame:
    mart, *_ = reports.REPORTS[report]
    lake = _lake(spark, raw_dir)
    lake.write(_tables(spark, raw_dir).mart(mart), "marts", mart)
    out = reports.write_report(lake, report)
    return out


def report_final_standings(spark, raw_dir):
    return _report(spark, raw_dir, "final_standings")


def report_season_summary(spark, raw_dir):
    return _report(spark, raw_dir, "season_summary")


def report_race_narrative(spark, raw_dir):
    return _report(spark, raw_dir, "race_narrative")


def export_csv_durations(spark, raw_dir):
    """The typed lap table as CSV, durations as whole milliseconds; returns the CSV rows."""
    t = _tables(spark, raw_dir)
    return export_csv(_lake(spark, raw_dir), t.silver("lap_times"), "lap_times")


# -- SQL --------------------------------------------------------------------------
def _sql(spark, raw_dir, sql: str, **params) -> DataFrame:
    _tables(spark, raw_dir).register_sql_views()
    return reports.run_sql(spark, sql, **params)


def sql_constructor_wins(spark, raw_dir):
    return _sql(spark, raw_dir, reports.CONSTRUCTOR_WINS_SQL)


def sql_top_overperformers(spark, raw_dir):
    return _sql(spark, raw_dir, reports.TOP_OVERPERFORMERS_SQL)


def sql_race_winners(spark, raw_dir, season: int = 2023):
    return _sql(spark, raw_dir, reports.RACE_WINNERS_SQL, season=season)


def lake_catalog_views(spark, raw_dir):
    """Store the calendar and results, then point a catalog view at every stored table.

    Returns (layer, view_name, n_rows) per view.
    """
    lake = _lake(spark, raw_dir)
    t = LakeTables(RawTables(spark, raw_dir), lake, store=True)
    t.silver("races")
    t.silver("results")
    views = catalog.register_catalog_views(lake)
    return catalog.view_row_counts(lake, views)


def sql_views_per_layer(spark, raw_dir):
    lake = _lake(spark, raw_dir)
    t = LakeTables(RawTables(spark, raw_dir), lake, store=True)
    t.silver("races")
    t.silver("results")
    catalog.register_catalog_views(lake)
    return catalog.views_per_layer(lake)


# -- analyses ---------------------------------------------------------------------
def top_k_fastest_laps(spark, raw_dir):
    return insights.fastest_laps(_tables(spark, raw_dir).silver("lap_times"))


def approx_distinct_drivers(spark, raw_dir):
    return insights.approx_distinct_drivers(RawTables(spark, raw_dir).table("lap_times"))


def race_winners_by_circuit(spark, raw_dir):
    t = _tables(spark, raw_dir)
    return insights.race_winners_by_circuit(t.silver("results"), t.silver("races"))


def race_gap_trace(spark, raw_dir):
    return race_craft.gap_trace(_tables(spark, raw_dir).silver("lap_times"))


def pit_stop_strategy(spark, raw_dir):
    t = _tables(spark, raw_dir)
    return race_craft.stints(t.silver("lap_times"), t.silver("pit_stops"))


def safety_car_laps(spark, raw_dir):
    return race_craft.neutralised_laps(_tables(spark, raw_dir).intermediate("lap_pace_normalized"))


def overtakes(spark, raw_dir):
    t = _tables(spark, raw_dir)
    return race_craft.overtakes(t.silver("lap_times"), t.silver("pit_stops"))


def title_odds(spark, raw_dir):
    t = _tables(spark, raw_dir)
    return titles.title_odds(t.silver("results"), t.silver("sprint_results"), t.silver("races"))


def driver_career_records(spark, raw_dir):
    t = _tables(spark, raw_dir)
    return careers.driver_careers(t.silver("results"), t.silver("sprint_results"), t.silver("drivers"))


def standings_reconciliation(spark, raw_dir):
    t = _tables(spark, raw_dir)
    return careers.reconciled_standings(
        t.silver("driver_standings"), t.silver("constructor_standings"), t.silver("results"), t.silver("sprint_results")
    )


def teammate_h2h_qualifying(spark, raw_dir):
    return careers.qualifying_h2h(_tables(spark, raw_dir).silver("qualifying"))


def driver_pace_rating(spark, raw_dir):
    """Rate the drivers and store the ratings among the marts."""
    with Scratch(spark) as scratch:
        rated = ratings.pace_ratings(_tables(spark, raw_dir).silver("qualifying"), scratch)
        return _lake(spark, raw_dir).write(rated, "marts", "driver_pace_rating")


def finish_forecast(spark, raw_dir):
    t = _tables(spark, raw_dir)
    return forecast.finish_forecast(t.silver("results"), t.silver("qualifying"))


def name_history(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return careers.name_history(raw.table("circuits"), raw.table("constructors"), raw.table("drivers"))


def refetch_plan(spark, raw_dir):
    return refetch.refetch_plan(_tables(spark, raw_dir))


# -- data quality -------------------------------------------------------------------
def check_unique_key(spark, raw_dir):
    return quality.unique_keys(_tables(spark, raw_dir))


def check_not_null(spark, raw_dir):
    return quality.not_null(_tables(spark, raw_dir))


def check_range(spark, raw_dir):
    return quality.ranges(_tables(spark, raw_dir))


def check_allowed_values(spark, raw_dir):
    return quality.allowed_status_categories(_tables(spark, raw_dir))


def check_foreign_key(spark, raw_dir):
    return quality.foreign_keys(_tables(spark, raw_dir))


def check_pattern(spark, raw_dir):
    return quality.patterns(_tables(spark, raw_dir))


def check_dense_sequence(spark, raw_dir):
    return quality.dense_sequences(_tables(spark, raw_dir))


def check_monotonic(spark, raw_dir):
    return quality.monotonic_points(_tables(spark, raw_dir))


def check_row_count(spark, raw_dir):
    return quality.row_counts(_tables(spark, raw_dir))


def check_group_extreme(spark, raw_dir):
    return quality.champion_has_most_points(_tables(spark, raw_dir))


def check_schema(spark, raw_dir):
    """Store the typed results, laps and calendar, then compare their stored schemas."""
    lake = _lake(spark, raw_dir)
    t = LakeTables(RawTables(spark, raw_dir), lake, store=True)
    stored = {name: t.silver(name) for name in quality.SCHEMA_CHECKED}
    return quality.schemas(spark, stored)


def check_row_rule(spark, raw_dir):
    return quality.row_rules(_tables(spark, raw_dir))


def check_key_sets(spark, raw_dir):
    return quality.key_sets(_tables(spark, raw_dir))


def check_quantile_bounds(spark, raw_dir):
    return quality.lap_time_quantiles(_tables(spark, raw_dir))


# -- streaming ------------------------------------------------------------------------
def streaming_running_order(spark, raw_dir):
    """Latest lap and running position per race and driver from the lap files as a stream.

    The stream's checkpoint and update log live under the lake, so a rerun
    continues where the last run stopped and never counts a lap twice.
    """
    from pitwall.streaming.running_order import refresh_running_order

    state = f"{_lake(spark, raw_dir).root}/streams/running_order"
    return refresh_running_order(spark, raw_dir, state)


def streaming_championship_state(spark, raw_dir):
    """Season totals per driver from the race and sprint result files as streams."""
    from pitwall.streaming.championship import refresh_championship

    state = f"{_lake(spark, raw_dir).root}/streams/championship"
    return refresh_championship(spark, raw_dir, state)


# -- whole lake ---------------------------------------------------------------------
def build_lake(spark, raw_dir):
    """Build every layer of the lake, the reports and the catalog views.

    Returns (layer, table_name, n_rows) of every stored table.
    """
    from pitwall.plans.lake_build import build_lake as build, table_row_counts

    lake = _lake(spark, raw_dir)
    return table_row_counts(lake, build(spark, raw_dir, lake))


def lake_run_history(spark, raw_dir):
    """Build the whole lake from the bronze layer up and return what was recorded of each step."""
    from pitwall.plans.run_history import build_recorded_lake, step_history

    lake = _lake(spark, raw_dir)
    return step_history(lake, build_recorded_lake(RawTables(spark, raw_dir), lake))
