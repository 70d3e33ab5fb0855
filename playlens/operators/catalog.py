"""Plays matched to the class catalogue by title, and what follows from it per instructor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import columns as C

PCT = "video_watched_percentage"


def title_key(c: str) -> Column:
    """A title without white space at its ends (non-breaking spaces too), in lower case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def match_catalog(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play with the catalogue class of its title, its instructor and the number of such classes.

    Where classes share a title, one of the play's own length is preferred, then
    the least class id. The catalogue is reduced to one row per title, and per
    title and length, before it is joined: a play is never multiplied.
    """
    classes = catalog.where(F.col("class_id").isNotNull() & F.col("video_name").isNotNull()).select(
        title_key("video_name").alias("_title"), C.null_if_nan("video_length_min").alias("_length"),
        "class_id", F.struct("class_id", "instructor_code").alias("_class"))
    by_title = classes.groupBy("_title").agg(F.min("_class").alias("_first"),
                                             F.count_distinct("class_id").alias("_matches"))
    by_length = classes.where(F.col("_length").isNotNull()).groupBy("_title", "_length").agg(
        F.min("_class").alias("_same_length"))
    keyed = plays.withColumn("_title", title_key("video_name")).withColumn("_length", F.col("video_length_min"))
    found = keyed.join(by_title, "_title", "left").join(by_length, ["_title", "_length"], "left")
    taken = F.coalesce("_same_length", "_first")
    return found.select("event_id", "event_date", "user_id", "video_name", PCT, "video_rating",
                        taken["class_id"].alias("class_id"), taken["instructor_code"].alias("instructor_code"),
                        F.coalesce("_matches", F.lit(0)).cast("bigint").alias("matching_classes"))


def instructor_performance(matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays, users, completion rate and mean rating per instructor of the catalogue, idle ones included."""
    figures = matched.where(F.col("instructor_code").isNotNull()).groupBy("instructor_code").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"),
        F.try_divide(F.count_if(F.col(PCT) >= 1), F.count(PCT)).cast("double").alias("completion_rate"),
        F.avg("video_rating").alias("mean_rating"))
    names = catalog.where(F.col("instructor_code").isNotNull()).select("instructor_code").distinct()
    return names.join(figures, "instructor_code", "left").fillna(0, ["plays", "users"])
