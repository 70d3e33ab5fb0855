"""Do recommendations lead members to classes that they wouldn't have played anyway?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.sources.workspace import shared_dir

PAIR = ["user_id", "class_id", "played_week"]


def recommendation_uplift(matched_plays: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per model version: pairs of user and class played in the week after against the week before they were shown.

    Pairs that no version showed in the same weeks tell how plays changed
    anyway; ``lift`` is the ratio of both changes, null where a divisor is 0. Only
    weeks count whose neighbours lie within the plays' dates.

    Plays are reduced to one row per user, class and week and stay so: each
    impression looks for the week before it and the week after it. What follows
    has one row per week and version.
    """
    shared_dir(matched_plays.sparkSession)
    known = matched_plays.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull() & F.col("class_id").isNotNull())
    played = known.groupBy("user_id", "class_id", C.week_start("event_date").alias("played_week")).agg(
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date")).checkpoint()
    by_week = played.groupBy("played_week").agg(
        F.count(F.lit(1)).alias("pairs"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    dates = by_week.agg(F.min("first_date").alias("start"), F.max("last_date").alias("end"))

    # A pair counts once for each version that showed it in a week, and once, without a version, for all of them.
    served = impressions.where(F.col("user_id").isNotNull() & F.col("class_id").isNotNull() & F.col("model_version").isNotNull()).select(
        "user_id", "class_id", C.week_start(F.to_date("served_at")).alias("week"),
        F.explode(F.array("model_version", F.lit(None))).alias("model_version")).distinct()
    sides = F.array(F.struct(F.date_sub("week", 7).alias("played_week"), F.lit(1).alias("before"), F.lit(0).alias("after")),
                    F.struct(F.date_add("week", 7).alias("played_week"), F.lit(0).alias("before"), F.lit(1).alias("after")))
    hits = served.select("*", F.inline(sides)).join(played.select(*PAIR), PAIR).groupBy("week", "model_version").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    shown = served.groupBy("week", "model_version").agg(F.count(F.lit(1)).alias("pairs"))

    # From here on, there is one row per week and version.
    unshown = by_week.select(F.inline(F.array(
        F.struct(F.date_add("played_week", 7).alias("week"), F.col("pairs").alias("before"), F.lit(0).cast("bigint").alias("after")),
        F.struct(F.date_sub("played_week", 7).alias("week"), F.lit(0).cast("bigint").alias("before"), F.col("pairs").alias("after"))))).union(
        hits.where(F.col("model_version").isNull()).select("week", -F.col("before"), -F.col("after"))).groupBy("week").agg(
        F.sum("before").alias("other_before"), F.sum("after").alias("other_after"))
    whole = (F.date_sub("week", 7) >= F.col("start")) & (F.date_add("week", 13) <= F.col("end"))
    weeks = (shown.where(F.col("model_version").isNotNull()).join(hits, ["week", "model_version"], "left").join(unshown, "week", "left")
             .join(F.broadcast(dates), whole).fillna(0, ["before", "after", "other_before", "other_after"]))
    totals = weeks.groupBy("model_version").agg(
        F.sum("pairs").alias("shown"), F.sum("before").alias("shown_before"), F.sum("after").alias("shown_after"),
        F.sum("other_before").alias("other_before"), F.sum("other_after").alias("other_after"))
    change, usual = F.try_divide("shown_after", "shown_before"), F.try_divide("other_after", "other_before")
    return totals.withColumn("lift", F.try_divide(change, usual).cast("double"))
