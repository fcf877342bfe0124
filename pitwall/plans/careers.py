"""Records of drivers and teams over the years, and what their names were."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_to_micros
from pitwall.functions.text import strip_outer_space
from pitwall.operators.pairs import pairs_within_group
from pitwall.operators.stats import exact_sum

DAYS_PER_YEAR = 365.25
PODIUM = 3


def driver_careers(results: DataFrame, sprint_results: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per driver with a race result: races, wins, podiums, points and ages.

    Sprints only add points. Ages are null without a date of birth.
    """
    finish, date = F.col("finish_position"), F.col("race_date")
    entries = results.select("driver_id", "race_date", "finish_position", "points", F.lit(True).alias("is_race")).unionByName(
        sprint_results.select("driver_id", F.col("sprint_points").alias("points"), F.lit(False).alias("is_race")),
        allowMissingColumns=True,
    )
    careers = entries.where("driver_id is not null").groupBy("driver_id").agg(
        F.count_if("is_race").alias("n_races"),
        F.count_if(finish == 1).alias("n_wins"),
        F.count_if(finish <= PODIUM).alias("n_podiums"),
        exact_sum(F.col("points")).alias("total_points"),
        F.min(date).alias("first_race_date"),
        F.max(date).alias("last_race_date"),
        F.min(F.when(finish == 1, date)).alias("first_win_date"),
    )
    people = drivers.select("driver_id", "full_name", "date_of_birth")

    def age(on: str) -> Column:
        return F.date_diff(on, "date_of_birth") / DAYS_PER_YEAR

    return careers.where("n_races > 0").join(people, "driver_id", "left").select(
        "driver_id", "full_name", "n_races", "n_wins", "n_podiums", "total_points",
        "first_race_date", "last_race_date", "first_win_date",
        age("first_race_date").alias("age_at_first_race"), age("first_win_date").alias("age_at_first_win"),
    )


def reconciled_standings(
    driver_standings: DataFrame, constructor_standings: DataFrame, results: DataFrame, sprint_results: DataFrame
) -> DataFrame:
    """Published final points and wins beside those that the results add up to.

    An entry that only one side knows has nulls on the other, so missing results and missing
    standings both show.
    """
    won = (F.col("finish_position") == 1) & F.col("finish_position_text").rlike(r"^\d+$")
    entries = results.select("season", "driver_id", "constructor_id", "points", won.alias("won")).unionByName(
        sprint_results.select("season", "driver_id", "constructor_id", F.col("sprint_points").alias("points"), F.lit(False).alias("won"))
    )
    kinds = []
    for kind, standings in (("driver", driver_standings), ("constructor", constructor_standings)):
        entity = F.col(f"{kind}_id").alias("entity_id")
        published = standings.select(
            "season", entity, F.col("final_points").alias("published_points"), F.col("season_wins").cast("bigint").alias("published_wins")
        ).where("entity_id is not null").distinct()
        raced = entries.groupBy("season", entity).agg(
            exact_sum(F.col("points")).alias("raced_points"), F.count_if("won").alias("raced_wins")
        ).where("entity_id is not null")
        kinds.append(published.join(raced, ["season", "entity_id"], "full_outer").withColumn("kind", F.lit(kind)))
    return reduce(DataFrame.unionByName, kinds).select(
        "season", "kind", "entity_id", "published_points", "raced_points",
        F.round(F.col("published_points") - F.col("raced_points"), 6).alias("points_difference"),
        "published_wins", "raced_wins", (F.col("published_wins") - F.col("raced_wins")).alias("wins_difference"),
    )


def qualifying_h2h(qualifying: DataFrame) -> DataFrame:
    """Head-to-head of each pair of teammates on their best qualifying times, per season and team.

    Equal times count for driver b, as in the head-to-head of races.
    """
    pairs = pairs_within_group(qualifying, ["race_id", "season", "constructor_id"], "driver_id", ["best_quali_time"])
    a, b = (duration_to_micros(F.col(f"best_quali_time_{side}")) for side in "ab")
    found = pairs.groupBy(
        "season", "constructor_id", F.col("driver_id_a").alias("driver_a"), F.col("driver_id_b").alias("driver_b")
    ).agg(
        F.count_if(a < b).alias("a_wins"),
        F.count_if(a >= b).alias("b_wins"),
        F.count(a - b).alias("races_compared"),
        (F.avg(a - b) / 1000000).alias("a_avg_gap_s"),
    )
    return found.withColumn("a_win_rate", F.try_divide("a_wins", "races_compared"))


def name_history(circuits: DataFrame, constructors: DataFrame, drivers: DataFrame) -> DataFrame:
    """From which to which season each circuit name, team name and driver code was in use.

    Takes the raw registers, as the typed ones keep only the first name. Seasons without a row don't
    end a period; a name that returns later opens a new one.
    """
    sources = [
        ("circuit_name", circuits, "circuitId", "circuitName"),
        ("constructor_name", constructors, "constructorId", "name"),
        ("driver_code", drivers, "driverId", "code"),
    ]
    rows = reduce(
        DataFrame.unionByName,
        [
            table.select(
                F.lit(attribute).alias("attribute"), F.col(entity).alias("entity_id"),
                F.col("season").try_cast("int").alias("from_season"), strip_outer_space(value).alias("value"),
            )
            for attribute, table, entity, value in sources
        ],
    )
    rows = rows.where("value != '' and entity_id is not null and from_season is not null").distinct()
    by_season = Window.partitionBy("attribute", "entity_id").orderBy("from_season", "value")
    starts = rows.withColumn("before", F.lag("value").over(by_season)).where(~F.col("value").eqNullSafe(F.col("before")))
    return starts.select(
        "attribute", "entity_id", "from_season", (F.lead("from_season").over(by_season) - 1).alias("to_season"), "value"
    )
