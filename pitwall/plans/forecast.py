"""Forecast finishing positions from what is known before a race."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days that results count as recent form.
FORM_DAYS = 400
#: Results that a driver without any counts as having had in mid-field.
PRIOR_RESULTS = 3
FEATURES = ["grid_share", "quali_share", "driver_form", "team_form"]
MID_FIELD = 0.5


def _form(entity: str) -> Column:
    """Mean share of the field ahead at the finish in the entity's recent races, all before this race's day."""
    day = F.unix_date("race_date")
    recent = Window.partitionBy(entity).orderBy(day).rangeBetween(-FORM_DAYS, -1)
    total, n = F.coalesce(F.sum("finish_share").over(recent), F.lit(0.0)), F.count("finish_share").over(recent)
    return (total + PRIOR_RESULTS * MID_FIELD) / (n + PRIOR_RESULTS)


def forecast_entries(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Every result with what was known before the race, in shares of the field, and its own finish.

    A grid slot of 0 or null is the last one; a missing qualifying position is that of the grid.
    """
    cars = results.groupBy("race_id").agg(F.count(F.lit(1)).alias("cars"))  # one row for each race of the calendar
    quali = qualifying.groupBy("race_id", "driver_id").agg(F.min("quali_position").alias("quali_position"))
    entries = results.join(F.broadcast(cars), "race_id").join(quali, ["race_id", "driver_id"], "left")

    def share(position: Column) -> Column:
        return (position - 0.5) / F.col("cars")

    grid = F.when(F.col("grid_position") > 0, F.col("grid_position")).otherwise(F.col("cars"))
    entries = entries.select(
        "race_id", "season", "race_date", "driver_id", "constructor_id", "cars",
        share(grid).alias("grid_share"),
        share(F.coalesce("quali_position", grid)).alias("quali_share"),
        share(F.col("finish_position")).alias("finish_share"),
    )
    return entries.withColumn("driver_form", _form("driver_id")).withColumn("team_form", _form("constructor_id"))


def finish_forecast(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """The expected finishing position of every car in the latest season that has results.

    A linear model learns from earlier seasons how much grid, qualifying and recent form say. Form
    only reaches back from the day before a race, so no forecast depends on the race's own outcome
    or a later one. Without earlier seasons every car is forecast in mid-field.
    """
    entries = forecast_entries(results, qualifying)
    latest = results.agg(F.max("season")).first()[0]
    known = VectorAssembler(inputCols=FEATURES, outputCol="known")
    learned_from = entries.where((F.col("season") < latest) & F.col("finish_share").isNotNull() & F.col("race_date").isNotNull())
    expected = F.lit(MID_FIELD)
    if latest is not None and not learned_from.isEmpty():
        model = LinearRegression(featuresCol="known", labelCol="finish_share", solver="normal", regParam=1e-6).fit(
            known.transform(learned_from)
        )
        expected = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    forecast = F.greatest(F.lit(1.0), F.least(F.col("cars").cast("double"), expected * F.col("cars") + 0.5))
    return entries.where(F.col("season") == latest).select("race_id", "driver_id", forecast.alias("predicted_finish"))
