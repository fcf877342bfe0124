"""Chances of winning the drivers' championship, from repeated draws of past races."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Draws of each season's rest. The standard error of a chance is at most 0.0036.
DRAWS = 20_000
#: Draws that are held at a time: as many as this, and fewer for large fields of drivers.
BLOCK_DRAWS = 1_000
BLOCK_TOTALS = 4_000_000


def chances(so_far: np.ndarray, scores: np.ndarray, remaining: int, seed: int, draws: int = DRAWS) -> np.ndarray:
    """Each driver's chance of the highest total after ``remaining`` races like those of ``scores``.

    ``scores`` has a row for each past race and a column for each driver. Points are whole numbers,
    so that ties are exact; those who tie share the title.
    """
    rng, won, done = np.random.default_rng(seed), np.zeros(len(so_far)), 0
    draws = draws if remaining > 0 else 1
    block = min(BLOCK_DRAWS, max(1, BLOCK_TOTALS // max(1, len(so_far))))
    while done < draws:
        n = min(block, draws - done)
        often = rng.multinomial(max(remaining, 0), np.full(len(scores), 1 / len(scores)), size=n)
        totals = so_far + often.astype(float) @ scores
        first = totals == totals.max(axis=1, keepdims=True)
        won += (first / first.sum(axis=1, keepdims=True)).sum(axis=0)
        done += n
    return won / draws


def _coded(texts: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Each text's number among the distinct ones, and these; a null counts as a text."""
    coded = texts.combine_chunks().dictionary_encode(null_encoding="encode")
    return coded.indices.to_numpy(), coded.dictionary


def _after_race(rows: pa.Table) -> pa.Table:
    race, remaining = rows["of_race"][0].as_py(), rows["remaining"][0].as_py()
    driver, names = _coded(rows["driver_id"])
    past, races = _coded(rows["race_id"])
    scores = np.zeros((len(races), len(names)))
    np.add.at(scores, (past, driver), rows["points"].to_numpy().astype(float))
    own = pc.equal(rows["season"], rows["of_season"]).to_numpy()
    entered = np.unique(driver[own])
    so_far = scores[np.unique(past[own])].sum(axis=0)[entered]
    return pa.table({
        "race_id": pa.repeat(race, len(entered)), "driver_id": names.take(pa.array(entered)), "points_so_far": so_far / 1e6,
        "rounds_remaining": pa.repeat(pa.scalar(remaining, pa.int32()), len(entered)),
        "title_chance": chances(so_far, scores[:, entered], remaining, zlib.crc32(race.encode())),
    })


def title_odds(results: DataFrame, sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """After every race, each driver's points and chance of that season's title.

    Each remaining round repeats a race of this season so far or of the season before, drawn with
    equal chances; everyone scores again what they scored there. The draws for each race are one
    group of two seasons' results; their seed comes from the race, so that reruns agree.
    """
    entries = results.select("race_id", "season", "round", "driver_id", "points").unionByName(
        sprint_results.select("race_id", "season", "round", "driver_id", F.col("sprint_points").alias("points"))
    )
    points = F.sum(F.coalesce("points", F.lit(0.0)).cast("decimal(38,6)")) * 1_000_000
    scores = entries.groupBy("race_id", "season", "round", "driver_id").agg(points.cast("long").alias("points"))
    last = races.groupBy("season").agg(F.max("round").alias("last_round"))
    run = entries.select("race_id", "season", "round").distinct().join(last, "season", "left").select(
        F.col("race_id").alias("of_race"), F.col("season").alias("of_season"), F.col("round").alias("of_round"),
        F.greatest(F.col("last_round") - F.col("round"), F.lit(0)).alias("remaining"),
    )
    past = scores.withColumn("of_season", F.explode(F.array("season", F.col("season") + 1)))
    past = past.join(F.broadcast(run), "of_season")  # a row for each race of the calendar
    past = past.where((F.col("season") < F.col("of_season")) | (F.col("round") <= F.col("of_round")))
    return past.groupBy("of_race").applyInArrow(
        _after_race, "race_id string, driver_id string, points_so_far double, rounds_remaining int, title_chance double"
    )
