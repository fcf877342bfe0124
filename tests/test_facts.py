"""Facts and marts on small hand-built typed tables, including odd rows."""

import datetime as dt

import pytest

from pitwall.plans import facts, marts
from pitwall.schemas import SILVER_DDL, struct_type


def typed(spark, name, rows):
    schema = struct_type(SILVER_DDL[name])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def race(season, rnd, day):
    return {"race_id": f"{season}_{rnd:02d}", "season": season, "round": rnd,
            "race_date": dt.date(season, 3, day)}


def result(r, driver, team="t", finish=None, points=0.0, grid=None, flag=True, **kw):
    return {**r, "driver_id": driver, "constructor_id": team, "finish_position": finish,
            "points": points, "grid_position": grid, "finished_flag": flag, **kw}


def secs(s):
    return dt.timedelta(seconds=s)


def test_pit_totals_distinguish_null_durations_from_no_stops(spark):
    r1 = race(2023, 1, 1)
    res = typed(spark, "results", [result(r1, "a", finish=1), result(r1, "b", finish=2)])
    stops = typed(spark, "pit_stops", [{**r1, "driver_id": "a", "stop_number": 1, "stop_duration": None}])
    laps = typed(spark, "lap_times", [
        {**r1, "driver_id": "a", "lap": 1, "lap_time": dt.timedelta(seconds=90, milliseconds=1)},
        {**r1, "driver_id": "a", "lap": 2, "lap_time": dt.timedelta(seconds=90, milliseconds=2)},
    ])
    out = {r.driver_id: r for r in facts.driver_race_performance(res, stops, laps).collect()}
    assert (out["a"].total_pit_time, out["a"].n_stops) == (dt.timedelta(0), 0)
    assert (out["b"].total_pit_time, out["b"].n_stops) == (None, None)
    assert out["a"].avg_lap_seconds == 90.001
    assert out["a"].std_lap_time == dt.timedelta(microseconds=707)
    assert out["b"].avg_lap_seconds is None


def test_standings_swap_after_second_round(spark):
    r1, r2 = race(2023, 1, 1), race(2023, 2, 8)
    res = typed(spark, "results", [
        result(r1, "a", finish=2, points=18.0), result(r1, "b", finish=1, points=25.0),
        result(r2, "a", finish=1, points=25.0), result(r2, "b", finish=2, points=18.0),
    ])
    sprints = typed(spark, "sprint_results", [])
    state = facts.championship_state(res, sprints)
    races = typed(spark, "races", [{**r1}, {**r2}])
    prog = {(r.round, r.driver_id): r for r in marts.championship_progression(state, races).collect()}
    assert prog[(2, "a")].standing_after_race == 1 and prog[(2, "a")].position_change_vs_prev_race == -1
    assert prog[(2, "b")].standing_after_race == 2 and prog[(2, "b")].position_change_vs_prev_race == 1
    assert prog[(1, "a")].points_delta_vs_prev_race is None
    assert prog[(2, "a")].cumulative_points == 43.0 and prog[(2, "a")].gap_to_leader == 0.0


def test_elimination_with_one_round_left(spark):
    rounds = [race(2023, 1, 1), race(2023, 2, 8)]
    res = typed(spark, "results", [
        result(rounds[0], "lead", points=35.0), result(rounds[0], "near", points=1.0),
        result(rounds[0], "far", points=0.0),
    ])
    state = facts.championship_state(res, typed(spark, "sprint_results", []))
    # A leader 34 points ahead can still be caught; 35 ahead cannot.
    out = {r.driver_id: r.mathematically_eliminated
           for r in marts.championship_progression(state, typed(spark, "races", rounds)).collect()}
    assert out == {"lead": False, "near": False, "far": True}


def test_sprint_points_add_and_sprint_only_entries_have_no_team(spark):
    r1 = race(2023, 1, 1)
    res = typed(spark, "results", [result(r1, "a", team="t1", points=10.0)])
    spr = typed(spark, "sprint_results", [
        {**r1, "driver_id": "a", "sprint_points": 3.0}, {**r1, "driver_id": "z", "sprint_points": 8.0},
    ])
    got = {r.driver_id: (r.constructor_id, r.race_points)
           for r in facts.championship_state(res, spr).collect()}
    assert got == {"a": ("t1", 13.0), "z": (None, 8.0)}


def test_rolling_form_skips_nulls(spark):
    pts = [None, 2.0, None, 4.0, 6.0, 8.0, 10.0]
    rows = [result(race(2023, i + 1, i + 1), "a", points=p) for i, p in enumerate(pts)]
    out = sorted(facts.driver_form(typed(spark, "results", rows)).collect(), key=lambda r: r.round)
    assert [r.avg_points_5r for r in out] == [None, 2.0, 2.0, 3.0, 4.0, 5.0, 7.0]
    assert [r.races_to_date for r in out] == list(range(1, 8))


def test_teammates_with_null_finish_are_not_compared(spark):
    r1 = race(2023, 1, 1)
    rows = [result(r1, "b", team="t", finish=None, points=1.0),
            result(r1, "a", team="t", finish=3, points=4.0)]
    perf = facts.driver_race_performance(
        typed(spark, "results", rows), typed(spark, "pit_stops", []), typed(spark, "lap_times", [])
    )
    row = marts.teammate_h2h(perf).first()
    assert (row.driver_a, row.driver_b, row.races_compared, row.a_win_rate) == ("a", "b", 0, None)
    assert row.a_points_advantage == 3.0


def test_teammate_tie_counts_for_b(spark):
    r1 = race(2023, 1, 1)
    rows = [result(r1, "a", team="t", finish=2), result(r1, "b", team="t", finish=2)]
    perf = facts.driver_race_performance(
        typed(spark, "results", rows), typed(spark, "pit_stops", []), typed(spark, "lap_times", [])
    )
    row = marts.teammate_h2h(perf).first()
    assert (row.a_wins, row.b_wins, row.a_win_rate) == (0, 1, 0.0)


def test_dnf_analysis_always_has_six_categories(spark):
    r1 = race(2023, 1, 1)
    res = typed(spark, "results", [result(r1, "a", finish_status="Finished"),
                                   result(r1, "b", finish_status="Unknown text", flag=False)])
    status = typed(spark, "status", [{"status_id": 1, "status": "Finished", "historical_count": 1,
                                      "status_category": "finished"}])
    row = marts.dnf_analysis(res, status).first()
    assert (row.finished, row.lapped, row.mechanical, row.accident, row.disqualified, row.other) == (1, 0, 0, 0, 0, 1)
    assert (row.n_finished, row.n_starts, row.reliability) == (1, 2, 0.5)


def test_pit_crew_quantiles(spark):
    rows = [{"season": 2023, "constructor_id": "t", "stop_seconds": s} for s in (1.0, 2.0, 4.0, 10.0)]
    df = spark.createDataFrame(rows, "season int, constructor_id string, stop_seconds double")
    row = marts.pit_crew_ranking(df).first()
    assert row.median_stop_s == 3.0
    assert row.p95_stop_s == pytest.approx(9.1)
    assert row.iqr_stop_s == pytest.approx(3.75)
    assert (row.fastest_stop_s, row.n_stops, row.rank_in_season) == (1.0, 4, 1)


def test_single_circuit_difficulty_has_null_z_and_zero_index(spark):
    r1 = race(2023, 1, 1)
    races = typed(spark, "races", [{**r1, "circuit_id": "c1"}])
    fact_rows = spark.createDataFrame(
        [("2023_01", "c1", 1, 10, 0.5)],
        "race_id string, circuit_id string, n_dnfs bigint, n_starters bigint, avg_stops_per_driver double",
    )
    laps = typed(spark, "lap_times", [{**r1, "driver_id": "a", "lap": 1, "lap_time": secs(90)},
                                      {**r1, "driver_id": "a", "lap": 2, "lap_time": secs(92)}])
    row = marts.circuit_difficulty_index(fact_rows, laps, races).first()
    assert row.avg_dnf_rate_z is None and row.lap_time_cv_z is None
    assert row.difficulty_index == 0.0
    assert row.avg_dnf_rate == 0.1


def test_lap_baseline_uses_top_five_finishers(spark):
    r1 = race(2023, 1, 1)
    res = typed(spark, "results", [result(r1, d, finish=i + 1) for i, d in enumerate("abcdef")])
    laps = typed(spark, "lap_times", [
        {**r1, "driver_id": d, "lap": 1, "lap_time": secs(90 + i)} for i, d in enumerate("abcdef")
    ])
    out = {r.driver_id: r for r in facts.lap_pace_normalized(laps, res).collect()}
    assert out["f"].baseline_lap_time == secs(92)
    assert out["f"].lap_time_delta_ms == 3000
    assert out["c"].lap_time_ratio == 1.0


def test_pit_stop_ranks_by_hand(spark):
    """Invented stops: two races at one circuit, a tie and a stop without duration."""
    races = spark.createDataFrame([("r1", "c"), ("r2", "c")], "race_id string, circuit_id string")
    results = spark.createDataFrame(
        [("r1", "a", "t"), ("r1", "b", "u"), ("r2", "a", "t")], "race_id string, driver_id string, constructor_id string"
    )
    stops = spark.createDataFrame(
        [("r1", 1, "a", 1, 20), ("r1", 1, "a", 2, None), ("r1", 1, "b", 1, 30), ("r2", 2, "a", 1, 20)],
        "race_id string, round int, driver_id string, stop_number int, s int",
    ).selectExpr(
        "*", "2020 as season", "date'2020-01-01' as race_date", "1 as lap", "null as clock_time",
        "make_dt_interval(0, 0, 0, s) as stop_duration",
    )
    ranked = facts.pit_stop_efficiency(stops, races, results)
    got = {(r.race_id, r.driver_id, r.stop_number): tuple(r)[-4:] for r in ranked.collect()}
    assert got == {
        ("r1", "a", 1): (1, 1, 1, 0.375), ("r1", "a", 2): (None,) * 4,
        ("r1", "b", 1): (2, 1, 3, 0.75), ("r2", "a", 1): (1, 1, 1, 0.375),
    }
    # One set of two lookups for the rows and one for each rank's counts, and a join for each rank.
    assert ranked._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 4 * 2 + 3
