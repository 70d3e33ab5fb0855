"""Forecast of daily plays per class: a recent level times the usual share of the weekday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.sources.workspace import shared_dir

# Days after which a play counts half as much for a class's level.
HALF_LIFE = 14
# Days before the split from which the weekdays' shares are learned.
WEEKDAY_DAYS = 56


def class_levels(training: DataFrame, split_date: dt.date, half_life: float = HALF_LIFE) -> DataFrame:
    """Mean daily plays of each class since its first play, in which recent days weigh more.

    Days without plays have no row but count: the weights of all days since the
    first play form a geometric series, whose sum is known.
    """
    fade = 0.5 ** (1 / half_life)
    days_ago = F.date_diff(F.lit(split_date), "event_date")
    return training.groupBy("class_id").agg(
        (F.sum(F.col("plays") * F.pow(F.lit(fade), days_ago - 1)) * (1 - fade)
         / (1 - F.pow(F.lit(fade), F.max(days_ago)))).alias("level"))


def weekday_factors(training: DataFrame, split_date: dt.date) -> DataFrame:
    """Plays of a usual Monday, Tuesday and so on, relative to the mean of the weekdays; at most seven rows."""
    recent = training.where(F.col("event_date") >= F.date_sub(F.lit(split_date), WEEKDAY_DAYS))
    per_day = recent.groupBy("event_date").agg(F.sum("plays").alias("plays"))
    usual = per_day.groupBy(F.weekday("event_date").alias("weekday")).agg(F.avg("plays").alias("plays"))
    return usual.select("weekday", (F.col("plays") / F.avg("plays").over(Window.partitionBy())).alias("factor"))


def play_demand_forecast(matched_plays: DataFrame, split_date: dt.date, days: int = 14) -> DataFrame:
    """Expected and actual plays of every class with a play before ``split_date``, for ``days`` days from it on.

    Only plays before ``split_date`` enter the forecast. A weekday without any
    play to learn from counts as an average one.
    """
    shared_dir(matched_plays.sparkSession)
    known = matched_plays.where(F.col("event_date").isNotNull() & F.col("class_id").isNotNull())
    # One row per class and day, read four times below.
    daily = known.groupBy("class_id", "event_date").agg(F.count(F.lit(1)).alias("plays")).checkpoint()
    training = daily.where(F.col("event_date") < F.lit(split_date))
    first = F.lit(split_date)
    asked = class_levels(training, split_date).select(
        "class_id", "level", F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("forecast_date"))
    actual = daily.select("class_id", F.col("event_date").alias("forecast_date"), F.col("plays").alias("actual_plays"))
    return (asked.withColumn("weekday", F.weekday("forecast_date"))
            .join(weekday_factors(training, split_date), "weekday", "left")
            .join(actual, ["class_id", "forecast_date"], "left")
            .select("class_id", "forecast_date", (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast_plays"),
                    F.coalesce("actual_plays", F.lit(0)).cast("bigint").alias("actual_plays")))
