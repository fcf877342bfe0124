"""Marts: season-, team-, driver- and circuit-level summaries of the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_to_millis
from pitwall.functions.status import STATUS_CATEGORIES
from pitwall.operators.grouping import arg_max, arg_min
from pitwall.operators.pairs import pairs_within_group
from pitwall.operators.ranking import competition_ranks
from pitwall.operators.stats import add_zscores, count_distinct_with_null, exact_sum

# Most points a driver can still score per remaining round.
MAX_POINTS_PER_ROUND = 34


def championship_progression(state: DataFrame, races: DataFrame,
                             max_points_per_round: int = MAX_POINTS_PER_ROUND) -> DataFrame:
    """Championship state with season length, changes since the previous race and elimination."""
    # One row per season: bounded by the calendar.
    season_len = races.groupBy("season").agg(F.max("round").alias("total_rounds"))
    w = Window.partitionBy("season", "driver_id").orderBy(
        F.col("race_date").asc_nulls_first(), F.col("race_id").asc_nulls_first()
    )
    out = state.join(F.broadcast(season_len), "season", "left")
    remaining = F.col("total_rounds") - F.col("round")
    eliminated = (
        F.col("cumulative_points") + F.lit(max_points_per_round) * remaining
        < F.col("leader_points_after_race")
    )
    return out.select(
        *state.columns,
        "total_rounds",
        (F.col("cumulative_points") - F.lag("cumulative_points").over(w)).alias(
            "points_delta_vs_prev_race"
        ),
        (F.col("standing_after_race") - F.lag("standing_after_race").over(w)).alias(
            "position_change_vs_prev_race"
        ),
        remaining.alias("rounds_remaining"),
        F.coalesce(eliminated, F.lit(False)).alias("mathematically_eliminated"),
    )


def teammate_h2h(driver_perf: DataFrame) -> DataFrame:
    """Head-to-head of each pair of teammates per season and team.

    Pairs come from the cars of one team in one race (two in practice).  A tie
    counts for driver b; a positive pace advantage means driver a was slower.
    """
    pairs = pairs_within_group(
        driver_perf, ["race_id", "season", "constructor_id"], "driver_id",
        ["finish_position", "points", "avg_lap_seconds"],
    )
    fa, fb = F.col("finish_position_a"), F.col("finish_position_b")
    compared = fa.isNotNull() & fb.isNotNull()
    out = pairs.groupBy(
        "season", "constructor_id",
        F.col("driver_id_a").alias("driver_a"), F.col("driver_id_b").alias("driver_b"),
    ).agg(
        F.count_if(compared & (fa < fb)).alias("a_wins"),
        F.count_if(compared & (fa >= fb)).alias("b_wins"),
        F.count_if(compared).alias("races_compared"),
        exact_sum(F.col("points_a") - F.col("points_b")).alias("a_points_advantage"),
        F.avg(F.col("avg_lap_seconds_a") - F.col("avg_lap_seconds_b")).alias(
            "a_avg_pace_advantage_s"
        ),
    )
    return out.withColumn(
        "a_win_rate", F.try_divide(F.col("a_wins").cast("double"), F.col("races_compared"))
    )


def circuit_difficulty_index(facts: DataFrame, lap_times: DataFrame,
                             races: DataFrame) -> DataFrame:
    """Per circuit: DNF rate, stops per driver, lap-time variation, z-scores and their sum."""
    per_circuit = facts.groupBy("circuit_id").agg(
        F.avg(F.try_divide(F.col("n_dnfs").cast("double"), F.col("n_starters"))).alias(
            "avg_dnf_rate"
        ),
        F.avg("avg_stops_per_driver").alias("avg_stops_per_driver"),
        F.count(F.lit(1)).alias("n_races_in_window"),
    )
    ms = duration_to_millis(F.col("lap_time")).cast("double")
    variation = (
        lap_times.join(F.broadcast(races.select("race_id", "circuit_id")), "race_id", "inner")
        .groupBy("circuit_id")
        .agg(F.try_divide(F.stddev_samp(ms), F.avg(ms)).alias("lap_time_cv"))
    )
    out = per_circuit.join(variation, "circuit_id", "left")
    parts = ["avg_dnf_rate", "avg_stops_per_driver", "lap_time_cv"]
    out = add_zscores(out, parts)
    index = sum(F.coalesce(F.col(f"{p}_z"), F.lit(0.0)) for p in parts)
    return out.select(
        "circuit_id", *parts, "n_races_in_window", *[f"{p}_z" for p in parts],
        index.alias("difficulty_index"),
    ).select(
        "circuit_id", "avg_dnf_rate", "avg_stops_per_driver", "n_races_in_window",
        "lap_time_cv", "avg_dnf_rate_z", "avg_stops_per_driver_z", "lap_time_cv_z",
        "difficulty_index",
    )


def pit_crew_ranking(efficiency: DataFrame) -> DataFrame:
    """Per team and season: stop count, median, p95, IQR, fastest; ranked by median."""
    q = F.percentile(F.col("stop_seconds"), F.array(*[F.lit(x) for x in (0.25, 0.5, 0.75, 0.95)]))
    agg = efficiency.groupBy("season", "constructor_id").agg(
        F.count("stop_seconds").alias("n_stops"),
        q.alias("__q"),
        F.min("stop_seconds").alias("fastest_stop_s"),
    )
    out = agg.select(
        "season", "constructor_id", "n_stops",
        F.col("__q")[1].alias("median_stop_s"),
        F.col("__q")[3].alias("p95_stop_s"),
        (F.col("__q")[2] - F.col("__q")[0]).alias("iqr_stop_s"),
        "fastest_stop_s",
    )
    out = competition_ranks(out, ["season"], "median_stop_s", rank="rank_in_season")
    return out.select(
        "season", "constructor_id", "n_stops", "median_stop_s", "p95_stop_s", "iqr_stop_s",
        "fastest_stop_s", "rank_in_season",
    )


def driver_overperformance(quali_vs_race: DataFrame) -> DataFrame:
    """Per driver and season: points against expected points, with a season rank.

    Sums are decimal, so equal totals are equal regardless of summation order
    and ties rank together.
    """
    agg = quali_vs_race.groupBy("season", "driver_id").agg(
        exact_sum(F.col("points")).alias("total_points"),
        exact_sum(F.col("expected_points")).alias("total_expected_points"),
        exact_sum(F.col("points_overperformance")).alias("total_overperformance"),
        F.avg("points_overperformance").alias("avg_overperformance_per_race"),
        F.avg("positions_gained").alias("avg_positions_gained"),
        F.count(F.lit(1)).alias("races_started"),
    )
    return competition_ranks(
        agg, ["season"], "total_overperformance", descending=True, rank="season_rank"
    )


def dnf_analysis(results: DataFrame, status: DataFrame) -> DataFrame:
    """Per team and season: results per status category, finishes, starts and reliability."""
    # The status dictionary is a fixed-size table; categories per exact status text.
    categories = F.broadcast(
        status.select(F.col("status").alias("finish_status"), "status_category").distinct()
    )
    tagged = results.join(categories, "finish_status", "left").withColumn(
        "status_category", F.coalesce(F.col("status_category"), F.lit("other"))
    )
    counts = [F.count_if(F.col("status_category") == c).alias(c) for c in STATUS_CATEGORIES]
    out = tagged.groupBy("season", "constructor_id").agg(
        *counts,
        F.count_if(F.col("finished_flag")).alias("n_finished"),
        F.count(F.lit(1)).alias("n_starts"),
    )
    return out.withColumn(
        "reliability", F.try_divide(F.col("n_finished").cast("double"), F.col("n_starts"))
    )


def pace_evolution(normalized_laps: DataFrame) -> DataFrame:
    """Per driver and calendar month of a season: mean and median lap ratio, lap count."""
    ratio = F.col("lap_time_ratio")
    return normalized_laps.groupBy(
        "season", "driver_id", F.trunc("race_date", "month").alias("race_date")
    ).agg(
        F.avg(ratio).alias("avg_lap_ratio"),
        F.median(ratio).alias("median_lap_ratio"),
        F.count(F.lit(1)).alias("n_laps"),
    )


def race_narrative(facts: DataFrame, driver_perf: DataFrame) -> DataFrame:
    """Race facts without time and pit averages, plus the biggest mover and faller."""
    gained = F.col("positions_gained")
    movers = driver_perf.groupBy("race_id").agg(
        arg_max(F.col("driver_id"), gained, F.col("driver_id")).alias("biggest_mover_driver"),
        F.max(gained).alias("biggest_mover_positions"),
        arg_min(F.col("driver_id"), gained, F.col("driver_id")).alias("biggest_faller_driver"),
        F.min(gained).alias("biggest_faller_positions"),
    )
    keep = [c for c in facts.columns
            if c not in ("winner_race_time", "avg_pit_duration", "avg_stops_per_driver")]
    return facts.select(*keep).join(movers, "race_id", "left").select(
        *keep, "biggest_mover_driver", "biggest_mover_positions", "biggest_faller_driver",
        "biggest_faller_positions",
    )


def season_summary(driver_standings: DataFrame, constructor_standings: DataFrame,
                   facts: DataFrame) -> DataFrame:
    """One row per season whose published standings have a champion."""
    pos = F.col("final_position")
    drivers = driver_standings.groupBy("season").agg(
        arg_min(F.struct("driver_id", "final_points"), F.when(pos == 1, F.col("driver_id"))).alias("c"),
        arg_min(F.col("final_points"), F.when(pos == 2, F.col("driver_id"))).alias(
            "runner_up_points"
        ),
    ).where(F.col("c").isNotNull())
    teams = constructor_standings.groupBy("season").agg(
        arg_min(F.struct("constructor_id", "final_points"),
                F.when(pos == 1, F.col("constructor_id"))).alias("t"),
        arg_min(F.col("final_points"), F.when(pos == 2, F.col("constructor_id"))).alias(
            "constructor_runner_points"
        ),
    )
    winners = facts.groupBy("season").agg(
        count_distinct_with_null(F.col("winner_driver_id")).alias("n_distinct_winners"),
        count_distinct_with_null(F.col("winner_constructor_id")).alias(
            "n_distinct_winning_constructors"
        ),
        F.count(F.lit(1)).alias("n_races"),
    )
    out = drivers.join(teams, "season", "left").join(winners, "season", "left")
    return out.select(
        "season",
        F.col("c.driver_id").alias("champion_driver_id"),
        F.col("c.final_points").alias("champion_points"),
        "runner_up_points",
        F.col("t.constructor_id").alias("champion_constructor_id"),
        F.col("t.final_points").alias("constructor_champion_points"),
        "constructor_runner_points",
        "n_distinct_winners", "n_distinct_winning_constructors", "n_races",
        (F.col("c.final_points") - F.col("runner_up_points")).alias("driver_title_margin"),
        (F.col("t.final_points") - F.col("constructor_runner_points")).alias(
            "constructor_title_margin"
        ),
    )
