"""Derived facts: typed tables to per-race, per-driver and per-lap facts.

Shuffle and skew notes, since lap timing is by far the largest table and one
endurance race holds a tenth of it:

* Per-race results (baselines, fastest bests, leaders) have one row per
  scheduled race, a size fixed by the calendar, and are joined back by
  broadcast - lap rows are never shuffled by race alone.
* Aggregations run per (race, driver) or finer and are combined on the map
  side; holistic ones (median) keep one count per distinct value.
* Windows are partitioned per entity (driver season, team in a race) so each
  partition stays small; ranks over growing partitions use histograms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_to_micros, duration_to_millis, micros_to_duration
from pitwall.operators.grouping import arg_min
from pitwall.operators.ranking import competition_ranks, ordinal_rank
from pitwall.operators.stats import (
    duration_mean,
    duration_median,
    duration_stddev,
    exact_sum,
)

RACE_KEYS = ["race_id", "season", "round", "race_date"]

# Rolling-form window (races) and podium cut-off.
FORM_WINDOW = 5
PODIUM = 3
# Baseline cohort: laps of the drivers finishing in the top N of the race.
BASELINE_COHORT = 5
# Expected points by grid slot 1..16; other or missing slots expect 0.
EXPECTED_POINTS_BY_GRID = [
    18.5, 14.0, 11.5, 9.5, 7.5, 5.5, 4.0, 3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1,
]


def race_facts(races: DataFrame, results: DataFrame, qualifying: DataFrame,
               pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """One row per scheduled race, run or not, with winner, pole, fastest lap and counts."""
    spine = races.select(*RACE_KEYS, "race_name", "circuit_id")
    is_winner = F.col("finish_position") == 1
    res = results.groupBy("race_id").agg(
        arg_min(
            F.struct("driver_id", "constructor_id", "race_time"),
            F.when(is_winner, F.col("driver_id")),
        ).alias("w"),
        arg_min(
            F.struct("driver_id", "fastest_lap_time"), F.col("fastest_lap_time"), F.col("driver_id")
        ).alias("f"),
        F.count_if(~F.col("finished_flag")).alias("n_dnfs"),
        F.count(F.lit(1)).alias("n_starters"),
    )
    pole = qualifying.groupBy("race_id").agg(
        F.min(F.when(F.col("quali_position") == 1, F.col("driver_id"))).alias("pole_driver_id")
    )
    pits = pit_stops.groupBy("race_id").agg(
        F.count("stop_duration").alias("n_pit_stops"),
        duration_mean(F.col("stop_duration")).alias("avg_pit_duration"),
    )
    laps = lap_times.groupBy("race_id").agg(F.max("lap").alias("total_laps"))
    out = (
        spine.join(res, "race_id", "left")
        .join(pole, "race_id", "left")
        .join(pits, "race_id", "left")
        .join(laps, "race_id", "left")
    )
    stops = F.coalesce(F.col("n_pit_stops"), F.lit(0)).cast("double")
    return out.select(
        *RACE_KEYS, "race_name", "circuit_id",
        F.col("w.driver_id").alias("winner_driver_id"),
        F.col("w.constructor_id").alias("winner_constructor_id"),
        F.col("w.race_time").alias("winner_race_time"),
        "pole_driver_id",
        F.col("f.driver_id").alias("fastest_lap_driver_id"),
        F.col("f.fastest_lap_time").alias("fastest_lap_time"),
        "n_dnfs", "n_starters", "n_pit_stops", "avg_pit_duration", "total_laps",
        F.try_divide(stops, F.col("n_starters")).alias("avg_stops_per_driver"),
    )


def _pit_totals(pit_stops: DataFrame) -> DataFrame:
    micros = F.sum(duration_to_micros(F.col("stop_duration")))
    return pit_stops.groupBy("race_id", "driver_id").agg(
        micros_to_duration(F.coalesce(micros, F.lit(0))).alias("total_pit_time"),
        F.count("stop_duration").alias("n_stops"),
    )


def _lap_stats(lap_times: DataFrame) -> DataFrame:
    t = F.col("lap_time")
    return lap_times.groupBy("race_id", "driver_id").agg(
        duration_mean(t).alias("avg_lap_time"),
        duration_median(t).alias("median_lap_time"),
        duration_stddev(t).alias("std_lap_time"),
        F.min(t).alias("best_lap_time"),
    )


def driver_race_performance(results: DataFrame, pit_stops: DataFrame,
                            lap_times: DataFrame) -> DataFrame:
    """One row per result: pit totals, lap statistics and pace against winner and team."""
    base = results.select(
        *RACE_KEYS, "driver_id", "constructor_id", "grid_position", "finish_position",
        "points", "finished_flag", "finish_status",
    )
    out = (
        base.join(_pit_totals(pit_stops), ["race_id", "driver_id"], "left")
        .join(_lap_stats(lap_times), ["race_id", "driver_id"], "left")
        .withColumn("positions_gained", F.col("grid_position") - F.col("finish_position"))
        .withColumn("avg_lap_seconds", duration_to_millis(F.col("avg_lap_time")) / 1000.0)
    )
    # One row per race: bounded by the calendar, so broadcast.
    winners = out.groupBy("race_id").agg(
        arg_min(
            F.col("avg_lap_seconds"),
            F.when(F.col("finish_position") == 1, F.col("driver_id")),
        ).alias("winner_avg_lap_seconds")
    )
    team = Window.partitionBy("race_id", "constructor_id")
    out = (
        out.join(F.broadcast(winners), "race_id", "left")
        .withColumn(
            "pace_vs_teammate_s",
            F.col("avg_lap_seconds") - F.avg("avg_lap_seconds").over(team),
        )
        .withColumn(
            "pace_vs_winner_ratio",
            F.try_divide(F.col("avg_lap_seconds"), F.col("winner_avg_lap_seconds")),
        )
    )
    return out.select(
        *RACE_KEYS, "driver_id", "constructor_id", "grid_position", "finish_position", "points",
        "finished_flag", "finish_status", "total_pit_time", "n_stops", "avg_lap_time",
        "median_lap_time", "std_lap_time", "best_lap_time", "positions_gained",
        "avg_lap_seconds", "winner_avg_lap_seconds", "pace_vs_teammate_s",
        "pace_vs_winner_ratio",
    )


def constructor_race_performance(driver_perf: DataFrame) -> DataFrame:
    """One row per race and team, from the driver-race rows."""
    finish = F.col("finish_position")
    flag = F.col("finished_flag")
    return driver_perf.groupBy(*RACE_KEYS, "constructor_id").agg(
        exact_sum(F.col("points")).alias("constructor_points"),
        F.min(finish).alias("best_finish"),
        F.max(finish).alias("worst_finish"),
        F.avg("avg_lap_seconds").alias("avg_lap_seconds"),
        F.count(F.lit(1)).alias("n_cars"),
        F.count_if(~flag).alias("n_dnfs"),
        F.count_if(finish <= PODIUM).alias("n_podiums"),
        (~F.coalesce(F.bool_or(flag), F.lit(False))).alias("double_dnf"),
        F.bool_and(F.coalesce(finish <= PODIUM, F.lit(False))).alias("double_podium"),
    )


def lap_pace_normalized(lap_times: DataFrame, results: DataFrame,
                        cohort: int = BASELINE_COHORT) -> DataFrame:
    """Every lap with its race baseline (median lap of the top finishers) and its ratio to it."""
    # At most `cohort` drivers per scheduled race: a size fixed by the calendar.
    top = results.where(F.col("finish_position").between(1, cohort)).select(
        "race_id", "driver_id"
    )
    cohort_laps = lap_times.join(F.broadcast(top), ["race_id", "driver_id"], "left_semi")
    baseline = cohort_laps.groupBy("race_id").agg(
        duration_median(F.col("lap_time")).alias("baseline_lap_time")
    )
    out = lap_times.join(F.broadcast(baseline), "race_id", "left")
    lap_ms = duration_to_millis(F.col("lap_time"))
    base_ms = duration_to_millis(F.col("baseline_lap_time"))
    return out.select(
        *RACE_KEYS, "driver_id", "lap", "position_at_lap", "lap_time", "baseline_lap_time",
        F.try_divide(lap_ms.cast("double"), base_ms.cast("double")).alias("lap_time_ratio"),
        (lap_ms - base_ms).alias("lap_time_delta_ms"),
    )


def pit_stop_efficiency(pit_stops: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Every stop ranked within its race, team-season and circuit history.

    Each rank comes from a histogram of stop times, so the all-time circuit
    ranking never sorts a circuit's whole history in one task.
    """
    circuits = F.broadcast(races.select("race_id", "circuit_id"))
    teams = results.select("race_id", "driver_id", "constructor_id")
    stops = (
        pit_stops.join(circuits, "race_id", "left")
        .join(teams, ["race_id", "driver_id"], "left")
        .withColumn("stop_seconds", duration_to_millis(F.col("stop_duration")) / 1000.0)
    )
    ranked = competition_ranks(stops, ["race_id"], "stop_seconds", rank="rank_in_race")
    ranked = competition_ranks(
        ranked, ["season", "constructor_id"], "stop_seconds", rank="rank_in_constructor_season",
        count_from=stops,
    )
    ranked = competition_ranks(
        ranked, ["circuit_id"], "stop_seconds", rank="rank_at_circuit_alltime",
        at_or_before="__le", partition_size="__size", count_from=stops,
    )
    pct = ((F.col("rank_at_circuit_alltime") + F.col("__le")) / 2) / F.col("__size")
    return ranked.select(
        *RACE_KEYS, "driver_id", "stop_number", "lap", "clock_time", "stop_duration",
        "circuit_id", "constructor_id", "stop_seconds", "rank_in_race",
        "rank_in_constructor_season", "rank_at_circuit_alltime",
        pct.alias("circuit_percentile"),
    )


def expected_points(grid: Column, table: list[float] = EXPECTED_POINTS_BY_GRID) -> Column:
    """Expected points for a grid slot; slots outside the table, or null, expect 0."""
    values = F.array(*[F.lit(float(v)) for v in table])
    in_table = grid.between(1, len(table))
    return F.when(in_table, F.element_at(values, grid.cast("int"))).otherwise(F.lit(0.0))


def qualifying_vs_race(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Results with qualifying, expected points by grid slot and the differences."""
    q = qualifying.select("race_id", "driver_id", "quali_position", "best_quali_time",
                          "gap_to_pole")
    out = results.select(
        *RACE_KEYS, "driver_id", "constructor_id", "grid_position", "finish_position", "points"
    ).join(q, ["race_id", "driver_id"], "left")
    out = out.withColumn("expected_points", expected_points(F.col("grid_position")))
    return out.select(
        *RACE_KEYS, "driver_id", "constructor_id", "grid_position", "finish_position", "points",
        "quali_position", "best_quali_time", "gap_to_pole", "expected_points",
        (F.col("points") - F.col("expected_points")).alias("points_overperformance"),
        (F.col("grid_position") - F.col("finish_position")).alias("positions_gained"),
        (F.col("quali_position") - F.col("finish_position")).alias("quali_to_finish_delta"),
    )


def driver_form(results: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Rolling form over each driver's last ``window`` entries, across seasons."""
    order = [F.col("race_date").asc_nulls_first(), F.col("race_id").asc_nulls_first()]
    per_driver = Window.partitionBy("driver_id").orderBy(*order)
    last_n = per_driver.rowsBetween(-(window - 1), Window.currentRow)
    to_date = per_driver.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    finish = F.col("finish_position")
    podium = F.when(finish.isNotNull(), (finish <= PODIUM).cast("double"))
    dnf = (~F.col("finished_flag")).cast("double")
    return results.select(
        *RACE_KEYS, "driver_id", "points", "finish_position", "finished_flag",
        F.avg("points").over(last_n).alias("avg_points_5r"),
        F.avg(finish).over(last_n).alias("avg_finish_5r"),
        F.avg(podium).over(last_n).alias("podium_rate_5r"),
        F.avg(dnf).over(last_n).alias("dnf_rate_5r"),
        F.count(F.lit(1)).over(to_date).alias("races_to_date"),
    )


def championship_state(results: DataFrame, sprint_results: DataFrame) -> DataFrame:
    """Running drivers' championship after every race, race plus sprint points."""
    entries = results.select(
        *RACE_KEYS, "driver_id", "constructor_id", F.col("points").alias("pts")
    ).unionByName(
        sprint_results.select(
            *RACE_KEYS, "driver_id", F.lit(None).cast("string").alias("constructor_id"),
            F.col("sprint_points").alias("pts"),
        )
    )
    per_race = entries.groupBy(*RACE_KEYS, "driver_id").agg(
        F.max("constructor_id").alias("constructor_id"),
        F.sum(F.coalesce(F.col("pts"), F.lit(0.0)).cast("decimal(38,6)")).alias("__pts"),
    )
    season_order = [F.col("race_date").asc_nulls_first(), F.col("race_id").asc_nulls_first()]
    running = (
        Window.partitionBy("season", "driver_id")
        .orderBy(*season_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = per_race.select(
        *RACE_KEYS, "driver_id", "constructor_id",
        F.col("__pts").cast("double").alias("race_points"),
        F.sum("__pts").over(running).cast("double").alias("cumulative_points"),
        F.count(F.lit(1)).over(running).alias("races_completed_in_season"),
    )
    out = ordinal_rank(
        out, ["race_id"], F.col("cumulative_points").desc(), F.col("driver_id").asc(),
        name="standing_after_race",
    )
    leader = F.max("cumulative_points").over(Window.partitionBy("race_id"))
    return out.withColumn("leader_points_after_race", leader).withColumn(
        "gap_to_leader", F.col("leader_points_after_race") - F.col("cumulative_points")
    ).select(
        *RACE_KEYS, "driver_id", "constructor_id", "race_points", "cumulative_points",
        "races_completed_in_season", "standing_after_race", "leader_points_after_race",
        "gap_to_leader",
    )
