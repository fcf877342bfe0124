"""Reference SQL (DuckDB dialect) stating what queries return, used as tests.

Each statement reads the raw tables as views named like the tables
(``races``, ``race_results``, ...) and is independent of the Spark code: it
re-derives the typed tables with DuckDB functions from the same rules.
Durations are DuckDB ``INTERVAL`` values.
"""

from __future__ import annotations

_NUM = r"(\d+(\.\d*)?|\.\d+)"
_CLOCK = _NUM + r"(:" + _NUM + r"){0,2}"


def _clock(e: str) -> str:
    """Clock text S.f / M:S.f / H:M:S.f to an interval, exact; null otherwise."""
    t = f"trim({e})"
    parts = f"string_split({t}, ':')"

    def part(i: int) -> str:
        return (f"coalesce(CAST(CASE WHEN len({parts}) >= {i} THEN list_extract({parts}, -{i}) END "
                f"AS DECIMAL(24,6)), 0)")

    secs = f"({part(1)} + {part(2)} * 60 + {part(3)} * 3600)"
    return (f"(CASE WHEN regexp_full_match({t}, '{_CLOCK}') "
            f"THEN to_microseconds(CAST({secs} * 1000000 AS BIGINT)) END)")


def _decimal_seconds(e: str) -> str:
    t = f"trim({e})"
    return (f"(CASE WHEN regexp_full_match({t}, '{_NUM}') "
            f"THEN to_microseconds(CAST(CAST({t} AS DECIMAL(24,6)) * 1000000 AS BIGINT)) END)")


def _int(e: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({e}), '[+-]?\\d+') THEN CAST(trim({e}) AS INTEGER) END)"


def _us(e: str) -> str:
    """Whole microseconds of an interval."""
    return f"CAST(round(epoch({e}) * 1000000) AS BIGINT)"


def _ms(e: str) -> str:
    """Whole milliseconds of an interval, truncated."""
    return f"CAST(trunc(round(epoch({e}) * 1000000) / 1000) AS BIGINT)"


_RACE_ID_RAW = (
    "CAST(season AS INTEGER)::VARCHAR || '_' || lpad(CAST(\"round\" AS INTEGER)::VARCHAR, "
    "CAST(greatest(length(CAST(\"round\" AS INTEGER)::VARCHAR), 2) AS INTEGER), '0')"
)


def _json(e: str, path: str) -> str:
    return f"json_extract_string({e}, '$.{path}')"


_RACE_KEYS = "c.race_id, CAST(x.season AS INTEGER) AS season, CAST(x.\"round\" AS INTEGER) AS \"round\", c.race_date"
_CAL_JOIN = ("LEFT JOIN races_t c ON c.season = CAST(x.season AS INTEGER) "
             "AND c.\"round\" = CAST(x.\"round\" AS INTEGER)")

TYPED_CTES = f"""
races_t AS (
  SELECT CAST(season AS INTEGER) AS season, CAST("round" AS INTEGER) AS "round",
    raceName AS race_name, {_json('Circuit', 'circuitId')} AS circuit_id,
    CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS race_date, url,
    CAST(season AS INTEGER)::VARCHAR || '_' ||
      lpad(CAST("round" AS INTEGER)::VARCHAR, CAST(greatest(length(CAST("round" AS INTEGER)::VARCHAR), 2) AS INTEGER), '0')
      AS race_id,
    CASE WHEN try_strptime(date, '%Y-%m-%d') IS NOT NULL
      THEN try_strptime(date || 'T' || time, '%Y-%m-%dT%H:%M:%SZ') END AS race_start_utc
  FROM races),
results_t AS (
  SELECT {_RACE_KEYS},
    {_json('x.Driver', 'driverId')} AS driver_id,
    {_json('x.Constructor', 'constructorId')} AS constructor_id,
    {_int('x.number')} AS car_number, {_int('x.grid')} AS grid_position,
    {_int('x.position')} AS finish_position, x.positionText AS finish_position_text,
    TRY_CAST(x.points AS DOUBLE) AS points, {_int('x.laps')} AS laps_completed,
    x.status AS finish_status, lower(x.status) = 'finished' AS finished_flag,
    to_milliseconds(TRY_CAST({_json('x.Time', 'millis')} AS BIGINT)) AS race_time,
    {_int(_json('x.FastestLap', 'lap'))} AS fastest_lap_no,
    {_clock(_json('x.FastestLap', 'Time.time'))} AS fastest_lap_time,
    TRY_CAST({_json('x.FastestLap', 'AverageSpeed.speed')} AS DOUBLE) AS fastest_lap_kph
  FROM (SELECT DISTINCT * FROM race_results) x {_CAL_JOIN}),
qualifying_base AS (
  SELECT {_RACE_KEYS},
    {_json('x.Driver', 'driverId')} AS driver_id,
    {_json('x.Constructor', 'constructorId')} AS constructor_id,
    {_int('x.number')} AS car_number, {_int('x.position')} AS quali_position,
    {_clock('x.Q1')} AS q1_time, {_clock('x.Q2')} AS q2_time, {_clock('x.Q3')} AS q3_time
  FROM (SELECT DISTINCT * FROM qualifying) x {_CAL_JOIN}),
qualifying_t AS (
  SELECT *, best_quali_time - min(best_quali_time) OVER (PARTITION BY season, "round") AS gap_to_pole
  FROM (SELECT *, least(q1_time, q2_time, q3_time) AS best_quali_time FROM qualifying_base)),
sprint_t AS (
  SELECT {_RACE_KEYS},
    {_json('x.Driver', 'driverId')} AS driver_id,
    {_json('x.Constructor', 'constructorId')} AS constructor_id,
    {_int('x.grid')} AS grid_position, {_int('x.position')} AS finish_position,
    TRY_CAST(x.points AS DOUBLE) AS sprint_points, {_int('x.laps')} AS laps_completed,
    x.status AS finish_status, lower(x.status) = 'finished' AS finished_flag,
    to_milliseconds(TRY_CAST({_json('x.Time', 'millis')} AS BIGINT)) AS sprint_time
  FROM (SELECT DISTINCT * FROM sprint_results) x {_CAL_JOIN}),
pit_t AS (
  SELECT {_RACE_KEYS}, x.driverId AS driver_id, {_int('x.stop')} AS stop_number,
    {_int('x.lap')} AS lap, x.time AS clock_time, {_decimal_seconds('x.duration')} AS stop_duration
  FROM (SELECT DISTINCT * FROM pit_stops) x {_CAL_JOIN}),
laps_t AS (
  SELECT {_RACE_KEYS}, x.driverId AS driver_id, CAST(x.lap AS INTEGER) AS lap,
    {_int('x.position')} AS position_at_lap, {_clock('x.time')} AS lap_time
  FROM (SELECT DISTINCT * FROM lap_times) x {_CAL_JOIN}),
drivers_t AS (
  SELECT driverId AS driver_id, code AS driver_code, {_int('permanentNumber')} AS permanent_number,
    givenName AS given_name, familyName AS family_name, givenName || ' ' || familyName AS full_name,
    CAST(try_strptime(dateOfBirth, '%Y-%m-%d') AS DATE) AS date_of_birth, nationality, url
  FROM drivers
  QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY TRY_CAST(season AS INTEGER) NULLS LAST,
    code, permanentNumber, givenName, familyName, dateOfBirth, nationality, url) = 1),
constructors_t AS (
  SELECT constructorId AS constructor_id, name AS constructor_name, nationality, url
  FROM constructors
  QUALIFY row_number() OVER (PARTITION BY constructorId ORDER BY TRY_CAST(season AS INTEGER) NULLS LAST,
    name, nationality, url) = 1),
circuits_t AS (
  SELECT circuitId AS circuit_id, circuitName AS circuit_name, url,
    {_json('Location', 'country')} AS country, {_json('Location', 'locality')} AS city,
    TRY_CAST({_json('Location', 'lat')} AS DOUBLE) AS lat,
    TRY_CAST({_json('Location', 'long')} AS DOUBLE) AS lon
  FROM circuits
  QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY TRY_CAST(season AS INTEGER) NULLS LAST,
    circuitName, url, Location) = 1),
status_t AS (
  SELECT CAST(statusId AS INTEGER) AS status_id, status, CAST("count" AS BIGINT) AS historical_count,
    CASE
      WHEN lower(status) = 'finished' THEN 'finished'
      WHEN regexp_matches(lower(status), '\\+\\d+ lap') THEN 'lapped'
      WHEN regexp_matches(lower(status), 'disqualified|excluded') THEN 'disqualified'
      WHEN regexp_matches(lower(status), 'accident|collision|damage|spun off') THEN 'accident'
      WHEN regexp_matches(lower(status), 'alternator|battery|brake|clutch|cooling|differential|driveshaft|electric|engine|exhaust|fuel|gearbox|hydraulic|mechanical|oil|overheating|power unit|puncture|radiator|spark|steering|suspension|technical|throttle|transmission|tyre|water|wheel') THEN 'mechanical'
      ELSE 'other' END AS status_category
  FROM status_codes),
driver_standings_t AS (
  SELECT CAST(season AS INTEGER) AS season, CAST("round" AS INTEGER) AS final_round,
    {_json('Driver', 'driverId')} AS driver_id, {_int('position')} AS final_position,
    CAST(points AS DOUBLE) AS final_points, {_int('wins')} AS season_wins
  FROM driver_standings),
constructor_standings_t AS (
  SELECT CAST(season AS INTEGER) AS season, CAST("round" AS INTEGER) AS final_round,
    {_json('Constructor', 'constructorId')} AS constructor_id, {_int('position')} AS final_position,
    CAST(points AS DOUBLE) AS final_points, {_int('wins')} AS season_wins
  FROM constructor_standings)
"""

FACT_CTES = f"""
race_facts_t AS (
  SELECT r.race_id, r.season, r."round", r.race_date, r.race_name, r.circuit_id,
    w.winner_driver_id, w.winner_constructor_id, w.winner_race_time, p.pole_driver_id,
    f.fastest_lap_driver_id, f.fastest_lap_time, a.n_dnfs, a.n_starters,
    s.n_pit_stops, s.avg_pit_duration, l.total_laps,
    CASE WHEN a.n_starters > 0 THEN coalesce(s.n_pit_stops, 0)::DOUBLE / a.n_starters END
      AS avg_stops_per_driver
  FROM races_t r
  LEFT JOIN (SELECT race_id, min(driver_id) AS winner_driver_id,
      arg_min(constructor_id, driver_id) AS winner_constructor_id,
      arg_min(race_time, driver_id) AS winner_race_time
    FROM results_t WHERE finish_position = 1 GROUP BY race_id) w USING (race_id)
  LEFT JOIN (SELECT race_id, min(driver_id) AS pole_driver_id FROM qualifying_t
    WHERE quali_position = 1 GROUP BY race_id) p USING (race_id)
  LEFT JOIN (SELECT race_id, driver_id AS fastest_lap_driver_id, fastest_lap_time FROM results_t
    WHERE fastest_lap_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY fastest_lap_time, driver_id) = 1) f
    USING (race_id)
  LEFT JOIN (SELECT race_id, CAST(count(*) FILTER (WHERE NOT finished_flag) AS BIGINT) AS n_dnfs,
      CAST(count(*) AS BIGINT) AS n_starters FROM results_t GROUP BY race_id) a USING (race_id)
  LEFT JOIN (SELECT race_id, CAST(count(stop_duration) AS BIGINT) AS n_pit_stops,
      to_microseconds(CAST(trunc(sum({_us('stop_duration')}) / count(stop_duration)) AS BIGINT))
        AS avg_pit_duration
    FROM pit_t GROUP BY race_id) s USING (race_id)
  LEFT JOIN (SELECT race_id, max(lap) AS total_laps FROM laps_t GROUP BY race_id) l USING (race_id)),
champ_entries AS (
  SELECT race_id, season, "round", race_date, driver_id,
    max(constructor_id) AS constructor_id, CAST(sum(coalesce(pts, 0)) AS DOUBLE) AS race_points
  FROM (SELECT race_id, season, "round", race_date, driver_id, constructor_id,
          CAST(points AS DECIMAL(38,6)) AS pts FROM results_t
        UNION ALL
        SELECT race_id, season, "round", race_date, driver_id, NULL,
          CAST(sprint_points AS DECIMAL(38,6)) FROM sprint_t)
  GROUP BY race_id, season, "round", race_date, driver_id),
champ_running AS (
  SELECT *,
    CAST(sum(CAST(race_points AS DECIMAL(38,6))) OVER w AS DOUBLE) AS cumulative_points,
    CAST(count(*) OVER w AS BIGINT) AS races_completed_in_season
  FROM champ_entries
  WINDOW w AS (PARTITION BY season, driver_id ORDER BY race_date NULLS FIRST, race_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
championship_state_t AS (
  SELECT race_id, season, "round", race_date, driver_id, constructor_id, race_points,
    cumulative_points, races_completed_in_season,
    CAST(row_number() OVER (PARTITION BY race_id ORDER BY cumulative_points DESC, driver_id) AS BIGINT)
      AS standing_after_race,
    max(cumulative_points) OVER (PARTITION BY race_id) AS leader_points_after_race,
    max(cumulative_points) OVER (PARTITION BY race_id) - cumulative_points AS gap_to_leader
  FROM champ_running),
championship_progression_t AS (
  SELECT s.*, t.total_rounds,
    s.cumulative_points - lag(s.cumulative_points) OVER w AS points_delta_vs_prev_race,
    s.standing_after_race - lag(s.standing_after_race) OVER w AS position_change_vs_prev_race,
    t.total_rounds - s."round" AS rounds_remaining,
    coalesce(s.cumulative_points + 34 * (t.total_rounds - s."round") < s.leader_points_after_race,
      false) AS mathematically_eliminated
  FROM championship_state_t s
  LEFT JOIN (SELECT season, max("round") AS total_rounds FROM races_t GROUP BY season) t USING (season)
  WINDOW w AS (PARTITION BY s.season, s.driver_id ORDER BY s.race_date NULLS FIRST, s.race_id NULLS FIRST)),
qualifying_vs_race_t AS (
  SELECT r.race_id, r.season, r."round", r.race_date, r.driver_id, r.constructor_id,
    r.grid_position, r.finish_position, r.points, q.quali_position, q.best_quali_time, q.gap_to_pole,
    CASE WHEN r.grid_position BETWEEN 1 AND 16 THEN
      [18.5, 14.0, 11.5, 9.5, 7.5, 5.5, 4.0, 3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1][r.grid_position]
      ELSE 0.0 END AS expected_points
  FROM results_t r LEFT JOIN qualifying_t q ON q.race_id = r.race_id AND q.driver_id = r.driver_id),
driver_overperformance_t AS (
  SELECT season, driver_id,
    CAST(coalesce(sum(CAST(points AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_points,
    CAST(coalesce(sum(CAST(expected_points AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_expected_points,
    CAST(coalesce(sum(CAST(points - expected_points AS DECIMAL(38,6))), 0) AS DOUBLE)
      AS total_overperformance,
    avg(points - expected_points) AS avg_overperformance_per_race,
    avg(grid_position - finish_position) AS avg_positions_gained,
    CAST(count(*) AS BIGINT) AS races_started
  FROM qualifying_vs_race_t GROUP BY season, driver_id),
season_summary_t AS (
  SELECT d.season, d.champion_driver_id, d.champion_points, d.runner_up_points,
    c.champion_constructor_id, c.constructor_champion_points, c.constructor_runner_points,
    w.n_distinct_winners, w.n_distinct_winning_constructors, w.n_races,
    d.champion_points - d.runner_up_points AS driver_title_margin,
    c.constructor_champion_points - c.constructor_runner_points AS constructor_title_margin
  FROM (SELECT season,
      min(driver_id) FILTER (WHERE final_position = 1) AS champion_driver_id,
      arg_min(final_points, driver_id) FILTER (WHERE final_position = 1) AS champion_points,
      arg_min(final_points, driver_id) FILTER (WHERE final_position = 2) AS runner_up_points
    FROM driver_standings_t GROUP BY season) d
  LEFT JOIN (SELECT season,
      min(constructor_id) FILTER (WHERE final_position = 1) AS champion_constructor_id,
      arg_min(final_points, constructor_id) FILTER (WHERE final_position = 1)
        AS constructor_champion_points,
      arg_min(final_points, constructor_id) FILTER (WHERE final_position = 2)
        AS constructor_runner_points
    FROM constructor_standings_t GROUP BY season) c USING (season)
  LEFT JOIN (SELECT season,
      CAST(count(DISTINCT winner_driver_id) + max(CASE WHEN winner_driver_id IS NULL THEN 1 ELSE 0 END)
        AS BIGINT) AS n_distinct_winners,
      CAST(count(DISTINCT winner_constructor_id)
        + max(CASE WHEN winner_constructor_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
        AS n_distinct_winning_constructors,
      CAST(count(*) AS BIGINT) AS n_races
    FROM race_facts_t GROUP BY season) w USING (season)
  WHERE d.champion_driver_id IS NOT NULL)
"""


PERFORMANCE_CTES = f"""
drp_base AS (
  SELECT r.race_id, r.season, r."round", r.race_date, r.driver_id, r.constructor_id, r.grid_position,
    r.finish_position, r.points, r.finished_flag, r.finish_status, p.total_pit_time, p.n_stops,
    l.avg_lap_time, l.median_lap_time, l.std_lap_time, l.best_lap_time,
    r.grid_position - r.finish_position AS positions_gained,
    {_ms('l.avg_lap_time')} / 1000.0 AS avg_lap_seconds
  FROM results_t r
  LEFT JOIN (SELECT race_id, driver_id,
      to_microseconds(CAST(coalesce(sum({_us('stop_duration')}), 0) AS BIGINT)) AS total_pit_time,
      CAST(count(stop_duration) AS BIGINT) AS n_stops
    FROM pit_t GROUP BY race_id, driver_id) p ON p.race_id = r.race_id AND p.driver_id = r.driver_id
  LEFT JOIN (SELECT race_id, driver_id,
      to_microseconds(CAST(trunc(sum({_us('lap_time')}) / count(lap_time)) AS BIGINT)) AS avg_lap_time,
      to_microseconds(CAST(floor(quantile_cont({_us('lap_time')}, 0.5)) AS BIGINT)) AS median_lap_time,
      to_microseconds(CAST(trunc(stddev_samp({_us('lap_time')})) AS BIGINT)) AS std_lap_time,
      min(lap_time) AS best_lap_time
    FROM laps_t GROUP BY race_id, driver_id) l ON l.race_id = r.race_id AND l.driver_id = r.driver_id),
drp_t AS (
  SELECT b.*, w.winner_avg_lap_seconds,
    b.avg_lap_seconds - avg(b.avg_lap_seconds) OVER (PARTITION BY b.race_id, b.constructor_id)
      AS pace_vs_teammate_s,
    CASE WHEN w.winner_avg_lap_seconds <> 0 THEN b.avg_lap_seconds / w.winner_avg_lap_seconds END
      AS pace_vs_winner_ratio
  FROM drp_base b
  LEFT JOIN (SELECT race_id, arg_min(avg_lap_seconds, driver_id) AS winner_avg_lap_seconds
    FROM drp_base WHERE finish_position = 1 GROUP BY race_id) w ON w.race_id = b.race_id),
lpn_t AS (
  SELECT l.race_id, l.season, l."round", l.race_date, l.driver_id, l.lap, l.position_at_lap,
    l.lap_time, b.baseline_lap_time,
    CASE WHEN {_ms('b.baseline_lap_time')} <> 0
      THEN {_ms('l.lap_time')}::DOUBLE / {_ms('b.baseline_lap_time')} END AS lap_time_ratio,
    {_ms('l.lap_time')} - {_ms('b.baseline_lap_time')} AS lap_time_delta_ms
  FROM laps_t l
  LEFT JOIN (SELECT x.race_id,
      to_microseconds(CAST(floor(quantile_cont({_us('x.lap_time')}, 0.5)) AS BIGINT))
        AS baseline_lap_time
    FROM laps_t x WHERE EXISTS (SELECT 1 FROM results_t r WHERE r.race_id = x.race_id
      AND r.driver_id = x.driver_id AND r.finish_position BETWEEN 1 AND 5)
    GROUP BY x.race_id) b ON b.race_id = l.race_id),
pse_base AS (
  SELECT p.race_id, p.season, p."round", p.race_date, p.driver_id, p.stop_number, p.lap,
    p.clock_time, p.stop_duration, c.circuit_id, r.constructor_id,
    {_ms('p.stop_duration')} / 1000.0 AS stop_seconds
  FROM pit_t p
  LEFT JOIN races_t c ON c.race_id = p.race_id
  LEFT JOIN results_t r ON r.race_id = p.race_id AND r.driver_id = p.driver_id),
pse_t AS (
  SELECT *,
    CASE WHEN stop_seconds IS NOT NULL THEN CAST(rank() OVER (PARTITION BY race_id
      ORDER BY stop_seconds NULLS LAST) AS BIGINT) END AS rank_in_race,
    CASE WHEN stop_seconds IS NOT NULL THEN CAST(rank() OVER (PARTITION BY season, constructor_id
      ORDER BY stop_seconds NULLS LAST) AS BIGINT) END AS rank_in_constructor_season,
    CASE WHEN stop_seconds IS NOT NULL THEN CAST(rank() OVER (PARTITION BY circuit_id
      ORDER BY stop_seconds NULLS LAST) AS BIGINT) END AS rank_at_circuit_alltime,
    CASE WHEN stop_seconds IS NOT NULL THEN
      ((rank() OVER (PARTITION BY circuit_id ORDER BY stop_seconds NULLS LAST)
        + count(stop_seconds) OVER (PARTITION BY circuit_id ORDER BY stop_seconds NULLS LAST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0)
      / count(*) OVER (PARTITION BY circuit_id) END AS circuit_percentile
  FROM pse_base),
race_narrative_t AS (
  SELECT f.race_id, f.season, f."round", f.race_date, f.race_name, f.circuit_id, f.winner_driver_id,
    f.winner_constructor_id, f.pole_driver_id, f.fastest_lap_driver_id, f.fastest_lap_time,
    f.n_dnfs, f.n_starters, f.n_pit_stops, f.total_laps, mv.biggest_mover_driver,
    mv.biggest_mover_positions, fl.biggest_faller_driver, fl.biggest_faller_positions
  FROM race_facts_t f
  LEFT JOIN (SELECT race_id, driver_id AS biggest_mover_driver,
      positions_gained AS biggest_mover_positions
    FROM drp_t WHERE positions_gained IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY positions_gained DESC, driver_id) = 1
    ) mv ON mv.race_id = f.race_id
  LEFT JOIN (SELECT race_id, driver_id AS biggest_faller_driver,
      positions_gained AS biggest_faller_positions
    FROM drp_t WHERE positions_gained IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY positions_gained, driver_id) = 1
    ) fl ON fl.race_id = f.race_id)
"""


def _with(select: str) -> str:
    return (f"WITH {TYPED_CTES.strip()},\n{FACT_CTES.strip()},\n{PERFORMANCE_CTES.strip()}\n"
            f"{select.strip()}\n")


REFERENCE_SQL: dict[str, str] = {
    "clean_seasons": """
SELECT DISTINCT CAST(season AS INTEGER) AS season,
  'http://wiki.racing.example/wiki/' || CAST(season AS INTEGER)::VARCHAR || '_season' AS url
FROM races
""",
    "clean_circuits": _with("SELECT * FROM circuits_t"),
    "clean_drivers": _with("SELECT * FROM drivers_t"),
    "clean_constructors": _with("SELECT * FROM constructors_t"),
    "clean_status": _with("SELECT * FROM status_t"),
    "clean_races": _with(
        "SELECT season, \"round\", race_name, circuit_id, race_date, url, race_id, race_start_utc "
        "FROM races_t"
    ),
    "clean_results": _with("SELECT * FROM results_t"),
    "clean_qualifying": _with(
        "SELECT race_id, season, \"round\", race_date, driver_id, constructor_id, car_number, "
        "quali_position, q1_time, q2_time, q3_time, best_quali_time, gap_to_pole FROM qualifying_t"
    ),
    "clean_sprint_results": _with("SELECT * FROM sprint_t"),
    "clean_driver_standings": _with("SELECT * FROM driver_standings_t"),
    "clean_constructor_standings": _with("SELECT * FROM constructor_standings_t"),
    "clean_pit_stops": _with("SELECT * FROM pit_t"),
    "clean_lap_times": _with("SELECT * FROM laps_t"),
    "race_facts": _with("SELECT * FROM race_facts_t"),
    "championship_state": _with("SELECT * FROM championship_state_t"),
    "championship_progression": _with("SELECT * FROM championship_progression_t"),
    "qualifying_vs_race": _with("""
SELECT *, points - expected_points AS points_overperformance,
  grid_position - finish_position AS positions_gained,
  quali_position - finish_position AS quali_to_finish_delta
FROM qualifying_vs_race_t"""),
    "driver_overperformance": _with("""
SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY total_overperformance DESC) AS BIGINT)
  AS season_rank
FROM driver_overperformance_t"""),
    "season_summary": _with("SELECT * FROM season_summary_t"),
    "report_final_standings": _with("""
SELECT season, standing_after_race, driver_id, constructor_id, cumulative_points,
  races_completed_in_season
FROM championship_progression_t WHERE "round" = total_rounds
ORDER BY season, standing_after_race"""),
    "report_season_summary": _with("SELECT * FROM season_summary_t ORDER BY season"),
    "sql_top_overperformers": _with("""
SELECT season, driver_id, total_points, total_expected_points, total_overperformance
FROM driver_overperformance_t
ORDER BY total_overperformance DESC, season, driver_id LIMIT 10"""),
    "sql_constructor_wins": _with("""
SELECT season, winner_constructor_id, CAST(count(*) AS BIGINT) AS wins
FROM race_facts_t WHERE winner_constructor_id IS NOT NULL
GROUP BY season, winner_constructor_id
ORDER BY season, wins DESC, winner_constructor_id"""),
    "sql_race_winners": _with("""
SELECT r."round", r.race_name, d.full_name, res.points
FROM results_t res JOIN races_t r ON res.race_id = r.race_id
JOIN drivers_t d ON res.driver_id = d.driver_id
WHERE res.finish_position = 1 AND r.season = 2023
ORDER BY r."round" """),
    "dnf_analysis": _with("""
SELECT r.season, r.constructor_id,
  CAST(count(*) FILTER (WHERE coalesce(s.status_category, 'other') = 'finished') AS BIGINT) AS finished,
  CAST(count(*) FILTER (WHERE coalesce(s.status_category, 'other') = 'lapped') AS BIGINT) AS lapped,
  CAST(count(*) FILTER (WHERE coalesce(s.status_category, 'other') = 'mechanical') AS BIGINT) AS mechanical,
  CAST(count(*) FILTER (WHERE coalesce(s.status_category, 'other') = 'accident') AS BIGINT) AS accident,
  CAST(count(*) FILTER (WHERE coalesce(s.status_category, 'other') = 'disqualified') AS BIGINT)
    AS disqualified,
  CAST(count(*) FILTER (WHERE coalesce(s.status_category, 'other') = 'other') AS BIGINT) AS other,
  CAST(count(*) FILTER (WHERE r.finished_flag) AS BIGINT) AS n_finished,
  CAST(count(*) AS BIGINT) AS n_starts,
  count(*) FILTER (WHERE r.finished_flag) / count(*) AS reliability
FROM results_t r
LEFT JOIN (SELECT DISTINCT status, status_category FROM status_t) s ON s.status = r.finish_status
GROUP BY r.season, r.constructor_id"""),
    "top_k_fastest_laps": _with(f"""
SELECT CAST(row_number() OVER (ORDER BY lap_time, race_id, driver_id, lap) AS INTEGER) AS rank,
  race_id, driver_id, lap, {_ms('lap_time')} AS lap_time_ms
FROM laps_t WHERE lap_time IS NOT NULL
ORDER BY lap_time, race_id, driver_id, lap LIMIT 10"""),
    "race_winners_by_circuit": _with("""
SELECT r.circuit_id, res.driver_id, CAST(count(DISTINCT res.race_id) AS BIGINT) AS wins
FROM results_t res JOIN races_t r ON r.race_id = res.race_id
WHERE res.finish_position = 1 AND regexp_full_match(res.finish_position_text, '\\d+')
GROUP BY r.circuit_id, res.driver_id"""),
    "check_allowed_values": _with("""
SELECT status_category, CAST(count(*) AS BIGINT) AS n_rows FROM status_t
WHERE status_category IS NOT NULL
  AND status_category NOT IN ('finished', 'lapped', 'mechanical', 'accident', 'disqualified', 'other')
GROUP BY status_category"""),
    "check_monotonic": _with("""
SELECT season, driver_id, race_id, previous_points, cumulative_points FROM (
  SELECT *, lag(cumulative_points) OVER (PARTITION BY season, driver_id
    ORDER BY race_date NULLS FIRST, race_id NULLS FIRST) AS previous_points
  FROM championship_state_t)
WHERE cumulative_points < previous_points"""),
    "check_group_extreme": _with("""
SELECT s.season, s.champion_points, m.max_points
FROM season_summary_t s
LEFT JOIN (SELECT season, max(final_points) AS max_points FROM driver_standings_t GROUP BY season) m
  USING (season)
WHERE NOT coalesce(s.champion_points = m.max_points, false)"""),
}

_MORE: dict[str, str] = {
    "driver_race_performance": "SELECT * FROM drp_t",
    "constructor_race_performance": """
SELECT race_id, season, "round", race_date, constructor_id,
  CAST(coalesce(sum(CAST(points AS DECIMAL(38,6))), 0) AS DOUBLE) AS constructor_points,
  min(finish_position) AS best_finish, max(finish_position) AS worst_finish,
  avg(avg_lap_seconds) AS avg_lap_seconds, CAST(count(*) AS BIGINT) AS n_cars,
  CAST(count(*) FILTER (WHERE NOT finished_flag) AS BIGINT) AS n_dnfs,
  CAST(count(*) FILTER (WHERE finish_position <= 3) AS BIGINT) AS n_podiums,
  NOT coalesce(bool_or(finished_flag), false) AS double_dnf,
  bool_and(coalesce(finish_position <= 3, false)) AS double_podium
FROM drp_t GROUP BY race_id, season, "round", race_date, constructor_id""",
    "lap_pace_normalized": "SELECT * FROM lpn_t",
    "pit_stop_efficiency": "SELECT * FROM pse_t",
    "driver_form": """
SELECT race_id, season, "round", race_date, driver_id, points, finish_position, finished_flag,
  avg(points) OVER w5 AS avg_points_5r, avg(finish_position) OVER w5 AS avg_finish_5r,
  avg(CASE WHEN finish_position IS NULL THEN NULL WHEN finish_position <= 3 THEN 1.0 ELSE 0.0 END)
    OVER w5 AS podium_rate_5r,
  avg(CASE WHEN finished_flag IS NULL THEN NULL WHEN finished_flag THEN 0.0 ELSE 1.0 END)
    OVER w5 AS dnf_rate_5r,
  CAST(count(*) OVER wall AS BIGINT) AS races_to_date
FROM results_t
WINDOW w5 AS (PARTITION BY driver_id ORDER BY race_date NULLS FIRST, race_id NULLS FIRST
    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
  wall AS (PARTITION BY driver_id ORDER BY race_date NULLS FIRST, race_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
    "teammate_h2h": """
SELECT season, constructor_id, driver_a, driver_b,
  CAST(count(*) FILTER (WHERE fa IS NOT NULL AND fb IS NOT NULL AND fa < fb) AS BIGINT) AS a_wins,
  CAST(count(*) FILTER (WHERE fa IS NOT NULL AND fb IS NOT NULL AND fa >= fb) AS BIGINT) AS b_wins,
  CAST(count(*) FILTER (WHERE fa IS NOT NULL AND fb IS NOT NULL) AS BIGINT) AS races_compared,
  CAST(coalesce(sum(CAST(pa - pb AS DECIMAL(38,6))), 0) AS DOUBLE) AS a_points_advantage,
  avg(la - lb) AS a_avg_pace_advantage_s,
  CASE WHEN count(*) FILTER (WHERE fa IS NOT NULL AND fb IS NOT NULL) > 0 THEN
    count(*) FILTER (WHERE fa IS NOT NULL AND fb IS NOT NULL AND fa < fb)::DOUBLE
    / count(*) FILTER (WHERE fa IS NOT NULL AND fb IS NOT NULL) END AS a_win_rate
FROM (SELECT a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
    a.finish_position AS fa, b.finish_position AS fb, a.points AS pa, b.points AS pb,
    a.avg_lap_seconds AS la, b.avg_lap_seconds AS lb
  FROM drp_t a JOIN drp_t b ON a.race_id = b.race_id AND a.season = b.season
    AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id)
GROUP BY season, constructor_id, driver_a, driver_b""",
    "circuit_difficulty_index": f"""
SELECT circuit_id, avg_dnf_rate, avg_stops_per_driver, n_races_in_window, lap_time_cv,
  CASE WHEN s1 <> 0 THEN (avg_dnf_rate - m1) / s1 END AS avg_dnf_rate_z,
  CASE WHEN s2 <> 0 THEN (avg_stops_per_driver - m2) / s2 END AS avg_stops_per_driver_z,
  CASE WHEN s3 <> 0 THEN (lap_time_cv - m3) / s3 END AS lap_time_cv_z,
  coalesce(CASE WHEN s1 <> 0 THEN (avg_dnf_rate - m1) / s1 END, 0)
  + coalesce(CASE WHEN s2 <> 0 THEN (avg_stops_per_driver - m2) / s2 END, 0)
  + coalesce(CASE WHEN s3 <> 0 THEN (lap_time_cv - m3) / s3 END, 0) AS difficulty_index
FROM (SELECT pc.*, lv.lap_time_cv FROM
    (SELECT circuit_id,
       avg(CASE WHEN n_starters <> 0 THEN n_dnfs::DOUBLE / n_starters END) AS avg_dnf_rate,
       avg(avg_stops_per_driver) AS avg_stops_per_driver,
       CAST(count(*) AS BIGINT) AS n_races_in_window
     FROM race_facts_t GROUP BY circuit_id) pc
    LEFT JOIN (SELECT r.circuit_id,
       CASE WHEN avg({_ms('l.lap_time')}) <> 0
         THEN stddev_samp({_ms('l.lap_time')}::DOUBLE) / avg({_ms('l.lap_time')}::DOUBLE) END
         AS lap_time_cv
     FROM laps_t l JOIN races_t r ON r.race_id = l.race_id GROUP BY r.circuit_id) lv
    ON lv.circuit_id = pc.circuit_id) j
CROSS JOIN (SELECT avg(avg_dnf_rate) AS m1, stddev_samp(avg_dnf_rate) AS s1,
    avg(avg_stops_per_driver) AS m2, stddev_samp(avg_stops_per_driver) AS s2,
    avg(lap_time_cv) AS m3, stddev_samp(lap_time_cv) AS s3
  FROM (SELECT pc.*, lv.lap_time_cv FROM
    (SELECT circuit_id,
       avg(CASE WHEN n_starters <> 0 THEN n_dnfs::DOUBLE / n_starters END) AS avg_dnf_rate,
       avg(avg_stops_per_driver) AS avg_stops_per_driver
     FROM race_facts_t GROUP BY circuit_id) pc
    LEFT JOIN (SELECT r.circuit_id,
       CASE WHEN avg({_ms('l.lap_time')}) <> 0
         THEN stddev_samp({_ms('l.lap_time')}::DOUBLE) / avg({_ms('l.lap_time')}::DOUBLE) END
         AS lap_time_cv
     FROM laps_t l JOIN races_t r ON r.race_id = l.race_id GROUP BY r.circuit_id) lv
    ON lv.circuit_id = pc.circuit_id)) m""",
    "pit_crew_ranking": """
SELECT season, constructor_id, n_stops, median_stop_s, p95_stop_s, iqr_stop_s, fastest_stop_s,
  CASE WHEN median_stop_s IS NOT NULL THEN CAST(rank() OVER (PARTITION BY season
    ORDER BY median_stop_s NULLS LAST) AS BIGINT) END AS rank_in_season
FROM (SELECT season, constructor_id, CAST(count(stop_seconds) AS BIGINT) AS n_stops,
    quantile_cont(stop_seconds, 0.5) AS median_stop_s,
    quantile_cont(stop_seconds, 0.95) AS p95_stop_s,
    quantile_cont(stop_seconds, 0.75) - quantile_cont(stop_seconds, 0.25) AS iqr_stop_s,
    min(stop_seconds) AS fastest_stop_s
  FROM pse_t GROUP BY season, constructor_id)""",
    "pace_evolution": """
SELECT season, driver_id, CAST(date_trunc('month', race_date) AS DATE) AS race_date,
  avg(lap_time_ratio) AS avg_lap_ratio, quantile_cont(lap_time_ratio, 0.5) AS median_lap_ratio,
  CAST(count(*) AS BIGINT) AS n_laps
FROM lpn_t GROUP BY season, driver_id, CAST(date_trunc('month', race_date) AS DATE)""",
    "race_narrative": "SELECT * FROM race_narrative_t",
    "report_race_narrative": f"""
SELECT race_id, season, "round", race_date, race_name, circuit_id, winner_driver_id,
  winner_constructor_id, pole_driver_id, fastest_lap_driver_id,
  {_ms('fastest_lap_time')} AS fastest_lap_time, n_dnfs, n_starters, n_pit_stops, total_laps,
  biggest_mover_driver, biggest_mover_positions, biggest_faller_driver, biggest_faller_positions
FROM race_narrative_t ORDER BY season, "round" """,
    "export_csv_durations": f"""
SELECT race_id, season, "round", race_date, driver_id, lap, position_at_lap,
  {_ms('lap_time')} AS lap_time
FROM laps_t""",
    "quarantine_lap_times": f"""
SELECT season, "round", lap, driverId, position, time, reason FROM (
  SELECT *, CASE
      WHEN {_int('lap')} IS NULL THEN 'bad_lap'
      WHEN NOT coalesce(regexp_full_match(trim(time), '{_CLOCK}'), false) THEN 'bad_time'
      WHEN position IS NOT NULL AND {_int('position')} IS NULL THEN 'bad_position' END AS reason
  FROM (SELECT DISTINCT * FROM lap_times))
WHERE reason IS NOT NULL""",
    "streaming_running_order": f"""
SELECT {_RACE_ID_RAW} AS race_id, driverId AS driver_id,
  CAST(count(lap) AS BIGINT) AS laps_seen, max(lap) AS last_lap,
  arg_max_null(position, lap) AS position_at_last_lap, sum(ms) AS total_time_ms
FROM (SELECT season, "round", driverId, {_int('lap')} AS lap, {_int('position')} AS position,
    {_ms(_clock('time'))} AS ms
  FROM (SELECT * FROM lap_times
    QUALIFY row_number() OVER (PARTITION BY season, "round", driverId, lap ORDER BY position, time) = 1))
GROUP BY 1, 2""",
    "check_unique_key": """
SELECT 'results' AS table_name, race_id || '|' || driver_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM results_t GROUP BY race_id, driver_id HAVING count(*) > 1
UNION ALL SELECT 'qualifying', race_id || '|' || driver_id, count(*) FROM qualifying_t
  GROUP BY race_id, driver_id HAVING count(*) > 1
UNION ALL SELECT 'pit_stops', race_id || '|' || driver_id || '|' || coalesce(stop_number::VARCHAR, ''),
  count(*) FROM pit_t GROUP BY race_id, driver_id, stop_number HAVING count(*) > 1
UNION ALL SELECT 'lap_times', race_id || '|' || driver_id || '|' || lap::VARCHAR, count(*) FROM laps_t
  GROUP BY race_id, driver_id, lap HAVING count(*) > 1
UNION ALL SELECT 'races', race_id, count(*) FROM races_t GROUP BY race_id HAVING count(*) > 1""",
    "check_not_null": """
SELECT 'results' AS table_name, c AS column_name, CAST(n AS BIGINT) AS n_nulls FROM (
  SELECT 'race_id' AS c, count(*) FILTER (WHERE race_id IS NULL) AS n FROM results_t
  UNION ALL SELECT 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM results_t
  UNION ALL SELECT 'constructor_id', count(*) FILTER (WHERE constructor_id IS NULL) FROM results_t
  UNION ALL SELECT 'season', count(*) FILTER (WHERE season IS NULL) FROM results_t
  UNION ALL SELECT 'round', count(*) FILTER (WHERE "round" IS NULL) FROM results_t)
UNION ALL SELECT 'lap_times', c, n FROM (
  SELECT 'race_id' AS c, count(*) FILTER (WHERE race_id IS NULL) AS n FROM laps_t
  UNION ALL SELECT 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM laps_t
  UNION ALL SELECT 'lap', count(*) FILTER (WHERE lap IS NULL) FROM laps_t)
UNION ALL SELECT 'drivers', c, n FROM (
  SELECT 'driver_id' AS c, count(*) FILTER (WHERE driver_id IS NULL) AS n FROM drivers_t
  UNION ALL SELECT 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM drivers_t)""",
    "check_range": """
SELECT 'results' AS table_name, 'grid_position' AS column_name, '0' AS lo, '30' AS hi,
  CAST(count(*) FILTER (WHERE grid_position NOT BETWEEN 0 AND 30) AS BIGINT) AS n_violations FROM results_t
UNION ALL SELECT 'results', 'finish_position', '1', '30',
  count(*) FILTER (WHERE finish_position NOT BETWEEN 1 AND 30) FROM results_t
UNION ALL SELECT 'results', 'points', '0', '26', count(*) FILTER (WHERE points NOT BETWEEN 0 AND 26) FROM results_t
UNION ALL SELECT 'results', 'laps_completed', '0', '100',
  count(*) FILTER (WHERE laps_completed NOT BETWEEN 0 AND 100) FROM results_t
UNION ALL SELECT 'lap_times', 'lap', '1', '100', count(*) FILTER (WHERE lap NOT BETWEEN 1 AND 100) FROM laps_t
UNION ALL SELECT 'pit_stops', 'stop_duration', '1 s', '120 s',
  count(*) FILTER (WHERE stop_duration NOT BETWEEN INTERVAL 1 SECOND AND INTERVAL 120 SECOND) FROM pit_t""",
    "check_foreign_key": """
SELECT 'results.race_id->races' AS relation, coalesce(race_id, '') AS key_value,
  CAST(count(*) AS BIGINT) AS n_rows
FROM results_t r WHERE NOT EXISTS (SELECT 1 FROM races_t p WHERE p.race_id = r.race_id) GROUP BY race_id
UNION ALL SELECT 'results.driver_id->drivers', coalesce(driver_id, ''), count(*) FROM results_t r
  WHERE NOT EXISTS (SELECT 1 FROM drivers_t p WHERE p.driver_id = r.driver_id) GROUP BY driver_id
UNION ALL SELECT 'results.constructor_id->constructors', coalesce(constructor_id, ''), count(*)
  FROM results_t r WHERE NOT EXISTS (SELECT 1 FROM constructors_t p WHERE p.constructor_id = r.constructor_id)
  GROUP BY constructor_id
UNION ALL SELECT 'lap_times.race_id|driver_id->results', coalesce(race_id, '') || '|' || coalesce(driver_id, ''),
  count(*) FROM laps_t c WHERE NOT EXISTS (SELECT 1 FROM results_t p
    WHERE p.race_id = c.race_id AND p.driver_id = c.driver_id) GROUP BY race_id, driver_id
UNION ALL SELECT 'pit_stops.race_id|driver_id->results', coalesce(race_id, '') || '|' || coalesce(driver_id, ''),
  count(*) FROM pit_t c WHERE NOT EXISTS (SELECT 1 FROM results_t p
    WHERE p.race_id = c.race_id AND p.driver_id = c.driver_id) GROUP BY race_id, driver_id""",
    "check_pattern": """
SELECT 'races' AS table_name, 'race_id' AS column_name, race_id AS value, CAST(count(*) AS BIGINT) AS n_rows
FROM races_t WHERE race_id IS NOT NULL AND NOT regexp_full_match(race_id, '\\d{4}_\\d{2}') GROUP BY race_id
UNION ALL SELECT 'circuits', 'circuit_id', circuit_id, count(*) FROM circuits_t
  WHERE circuit_id IS NOT NULL AND NOT regexp_full_match(circuit_id, '[a-z0-9_]+') GROUP BY circuit_id
UNION ALL SELECT 'constructors', 'constructor_id', constructor_id, count(*) FROM constructors_t
  WHERE constructor_id IS NOT NULL AND NOT regexp_full_match(constructor_id, '[a-z0-9_]+')
  GROUP BY constructor_id
UNION ALL SELECT 'drivers', 'driver_code', driver_code, count(*) FROM drivers_t
  WHERE driver_code IS NOT NULL AND NOT regexp_full_match(driver_code, '[A-Z]{3}') GROUP BY driver_code""",
    "check_dense_sequence": """
SELECT 'pit_stop_number' AS check_name, coalesce(race_id, '') || '|' || coalesce(driver_id, '') AS group_key,
  CAST(min(stop_number) AS BIGINT) AS min_value, CAST(max(stop_number) AS BIGINT) AS max_value,
  CAST(count(DISTINCT stop_number) AS BIGINT) AS n_distinct
FROM pit_t GROUP BY race_id, driver_id
HAVING NOT coalesce(min(stop_number) = 1 AND max(stop_number) = count(DISTINCT stop_number), false)
UNION ALL SELECT 'standing', coalesce(race_id, ''), min(standing_after_race), max(standing_after_race),
  count(DISTINCT standing_after_race) FROM championship_state_t GROUP BY race_id
HAVING NOT coalesce(min(standing_after_race) = 1
  AND max(standing_after_race) = count(DISTINCT standing_after_race), false)""",
    "check_row_count": """
SELECT 'lap_pace_rows' AS check_name, (SELECT count(*) FROM lpn_t) AS actual,
  (SELECT count(*) FROM laps_t) AS expected,
  (SELECT count(*) FROM lpn_t) = (SELECT count(*) FROM laps_t) AS passed
UNION ALL SELECT 'laps_min', (SELECT count(*) FROM laps_t), 5000, (SELECT count(*) FROM laps_t) >= 5000
UNION ALL SELECT 'results_min', (SELECT count(*) FROM results_t), 400, (SELECT count(*) FROM results_t) >= 400
UNION ALL SELECT 'races_min', (SELECT count(*) FROM races_t), 20, (SELECT count(*) FROM races_t) >= 20""",
    "check_key_sets": """
SELECT 'summary_seasons' AS check_name, CAST(season AS VARCHAR) AS key_value, 'left_only' AS side
FROM (SELECT DISTINCT season FROM driver_standings_t WHERE final_position = 1
      EXCEPT SELECT season FROM season_summary_t)
UNION ALL SELECT 'summary_seasons', CAST(season AS VARCHAR), 'right_only'
FROM (SELECT season FROM season_summary_t
      EXCEPT SELECT DISTINCT season FROM driver_standings_t WHERE final_position = 1)
UNION ALL SELECT 'results_races', race_id, 'left_only'
FROM (SELECT DISTINCT race_id FROM results_t EXCEPT SELECT race_id FROM races_t)""",
}

_MORE |= {
    "race_gap_trace": f"""
SELECT race_id, driver_id, lap, elapsed_ms, elapsed_ms - leader_ms AS gap_to_leader_ms,
  elapsed_ms - ahead_ms AS gap_ahead_ms
FROM (
  SELECT *, min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS leader_ms,
    max(elapsed_ms) OVER (PARTITION BY race_id, lap ORDER BY elapsed_ms NULLS FIRST
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead_ms
  FROM (
    SELECT l.race_id, l.driver_id, l.lap, CAST(CASE WHEN l.lap >= 1 AND (
        SELECT count(*) FROM laps_t b WHERE b.race_id = l.race_id AND b.driver_id = l.driver_id
          AND b.lap BETWEEN 1 AND l.lap AND b.lap_time IS NOT NULL) = l.lap
      THEN (SELECT sum({_ms('b.lap_time')}) FROM laps_t b WHERE b.race_id = l.race_id
        AND b.driver_id = l.driver_id AND b.lap BETWEEN 1 AND l.lap) END AS BIGINT) AS elapsed_ms
    FROM laps_t l))""",
    "pit_stop_strategy": f"""
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint_number, min(lap) AS first_lap, max(lap) AS last_lap,
  count(*) AS n_laps, quantile_cont(pace, 0.5) / 1000000 AS median_lap_seconds
FROM (
  SELECT l.race_id, l.driver_id, l.lap,
    1 + (SELECT count(DISTINCT p.lap) FROM pit_t p WHERE p.race_id = l.race_id
      AND p.driver_id = l.driver_id AND p.lap < l.lap) AS stint,
    CASE WHEN NOT EXISTS (SELECT 1 FROM pit_t p WHERE p.race_id = l.race_id
      AND p.driver_id = l.driver_id AND p.lap = l.lap) THEN {_us('l.lap_time')} END AS pace
  FROM laps_t l)
GROUP BY race_id, driver_id, stint""",
    "safety_car_laps": """
SELECT race_id, lap, quantile_cont(lap_time_ratio, 0.5) AS median_lap_ratio, count(lap_time_ratio) AS n_drivers
FROM lpn_t GROUP BY race_id, lap HAVING quantile_cont(lap_time_ratio, 0.5) > 1.1""",
    "driver_career_records": """
SELECT r.driver_id, d.full_name, r.n_races, r.n_wins, r.n_podiums,
  CAST(r.points + coalesce(s.points, 0) AS DOUBLE) AS total_points, first_race_date, last_race_date, first_win_date,
  date_diff('day', date_of_birth, first_race_date) / 365.25 AS age_at_first_race,
  date_diff('day', date_of_birth, first_win_date) / 365.25 AS age_at_first_win
FROM (SELECT driver_id, count(*) AS n_races, count(*) FILTER (WHERE finish_position = 1) AS n_wins,
    count(*) FILTER (WHERE finish_position <= 3) AS n_podiums,
    coalesce(sum(CAST(points AS DECIMAL(38,6))), 0) AS points,
    min(race_date) AS first_race_date, max(race_date) AS last_race_date,
    min(race_date) FILTER (WHERE finish_position = 1) AS first_win_date
  FROM results_t WHERE driver_id IS NOT NULL GROUP BY driver_id) r
LEFT JOIN (SELECT driver_id, sum(CAST(sprint_points AS DECIMAL(38,6))) AS points FROM sprint_t GROUP BY driver_id) s
  USING (driver_id)
LEFT JOIN drivers_t d USING (driver_id)""",
    "standings_reconciliation": " UNION ALL ".join(
        f"""
SELECT season, '{kind}' AS kind, {kind}_id AS entity_id, p.final_points AS published_points, r.points AS raced_points,
  round(p.final_points - r.points, 6) AS points_difference, CAST(p.season_wins AS BIGINT) AS published_wins,
  r.wins AS raced_wins, p.season_wins - r.wins AS wins_difference
FROM (SELECT DISTINCT season, {kind}_id, final_points, season_wins FROM {kind}_standings_t WHERE {kind}_id IS NOT NULL) p
FULL JOIN (SELECT season, {kind}_id, CAST(coalesce(sum(CAST(points AS DECIMAL(38,6))), 0) AS DOUBLE) AS points,
    count(*) FILTER (WHERE won) AS wins
  FROM (SELECT season, {kind}_id, points,
          finish_position = 1 AND regexp_full_match(finish_position_text, '\\d+') AS won FROM results_t
        UNION ALL SELECT season, {kind}_id, sprint_points, false FROM sprint_t)
  WHERE {kind}_id IS NOT NULL GROUP BY season, {kind}_id) r USING (season, {kind}_id)"""
        for kind in ("driver", "constructor")
    ),
    "teammate_h2h_qualifying": f"""
SELECT a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
  count(*) FILTER (WHERE a.best_quali_time < b.best_quali_time) AS a_wins,
  count(*) FILTER (WHERE a.best_quali_time >= b.best_quali_time) AS b_wins,
  count({_us('a.best_quali_time')} - {_us('b.best_quali_time')}) AS races_compared,
  avg({_us('a.best_quali_time')} - {_us('b.best_quali_time')}) / 1000000 AS a_avg_gap_s,
  CASE WHEN count(a.best_quali_time - b.best_quali_time) > 0
    THEN count(*) FILTER (WHERE a.best_quali_time < b.best_quali_time)
      / count(a.best_quali_time - b.best_quali_time) END AS a_win_rate
FROM qualifying_t a JOIN qualifying_t b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
  AND a.driver_id < b.driver_id
GROUP BY a.season, a.constructor_id, a.driver_id, b.driver_id""",
    "name_history": """
SELECT attribute, entity_id, from_season,
  lead(from_season) OVER (PARTITION BY attribute, entity_id ORDER BY from_season, value) - 1 AS to_season, value
FROM (
  SELECT *, lag(value) OVER (PARTITION BY attribute, entity_id ORDER BY from_season, value) AS before
  FROM (
    SELECT DISTINCT 'circuit_name' AS attribute, circuitId AS entity_id, TRY_CAST(season AS INTEGER) AS from_season,
      trim(circuitName) AS value FROM circuits
    UNION SELECT 'constructor_name', constructorId, TRY_CAST(season AS INTEGER), trim(name) FROM constructors
    UNION SELECT 'driver_code', driverId, TRY_CAST(season AS INTEGER), trim(code) FROM drivers)
  WHERE value <> '' AND entity_id IS NOT NULL AND from_season IS NOT NULL)
WHERE before IS DISTINCT FROM value""",
    "overtakes": """
, stopped AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_t WHERE lap IS NOT NULL),
clear AS (
  SELECT l.race_id, l.driver_id, l.lap, min(l.position_at_lap) AS now
  FROM laps_t l ANTI JOIN stopped USING (race_id, driver_id, lap)
  WHERE l.position_at_lap IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT b.race_id, b.driver_id, b.lap, a.now AS before, b.now
  FROM clear a JOIN clear b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap = a.lap + 1),
passes AS (
  SELECT a.race_id, a.driver_id AS passing, b.driver_id AS passed
  FROM compared a JOIN compared b ON a.race_id = b.race_id AND a.lap = b.lap AND a.before > b.before AND a.now < b.now)
SELECT race_id, driver_id, coalesce(m.n, 0) AS passes_made, coalesce(s.n, 0) AS passes_suffered, coalesce(c.n, 0) AS laps_compared
FROM (SELECT DISTINCT race_id, driver_id FROM laps_t)
LEFT JOIN (SELECT race_id, passing AS driver_id, count(*) AS n FROM passes GROUP BY ALL) m USING (race_id, driver_id)
LEFT JOIN (SELECT race_id, passed AS driver_id, count(*) AS n FROM passes GROUP BY ALL) s USING (race_id, driver_id)
LEFT JOIN (SELECT race_id, driver_id, count(*) AS n FROM compared GROUP BY ALL) c USING (race_id, driver_id)""",
}
REFERENCE_SQL.update({name: _with(sql) for name, sql in _MORE.items()})

# Season totals per driver from the raw race and sprint rows, each entry once.
REFERENCE_SQL["streaming_championship_state"] = f"""
SELECT season, driver_id, round(sum(coalesce(points, 0)), 6) AS total_points,
  CAST(count(DISTINCT "round") AS BIGINT) AS races_entered,
  CAST(count(*) FILTER (WHERE win) AS BIGINT) AS wins, max("round") AS last_round
FROM (
  SELECT DISTINCT 'race' AS kind, TRY_CAST(season AS INTEGER) AS season,
    {_json('Driver', 'driverId')} AS driver_id, TRY_CAST("round" AS INTEGER) AS "round",
    TRY_CAST(points AS DOUBLE) AS points,
    coalesce({_int('position')} = 1 AND regexp_full_match(positionText, '\\d+'), false) AS win
  FROM race_results
  UNION ALL
  SELECT DISTINCT 'sprint', TRY_CAST(season AS INTEGER), {_json('Driver', 'driverId')},
    TRY_CAST("round" AS INTEGER), TRY_CAST(points AS DOUBLE), false
  FROM sprint_results)
GROUP BY season, driver_id
"""
