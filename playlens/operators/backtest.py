"""Backtest of a learned recommender: does it find what members newly played later?

The plays are split by date. The model learns from the earlier ones only; what
members then played for the first time is what it should have recommended. The
most popular videos are the bar that a model has to pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.models import best_unseen, dense_ids, fit_als
from playlens.sources.workspace import shared_dir

PCT = "video_watched_percentage"


def new_plays(plays: DataFrame, split_date) -> tuple[DataFrame, DataFrame]:
    """Training pairs with their plays and strength, and the relevant pairs: new to the user, known to the model."""
    known = plays.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull() & F.col("video_name").isNotNull())
    before = F.col("event_date") < F.lit(split_date)
    seen = known.where(before).groupBy("user_id", "video_name").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.greatest(F.coalesce(F.col(PCT), F.lit(0.0)), F.lit(0.05))).alias("strength")).checkpoint()
    later = known.where(~before).select("user_id", "video_name").distinct()
    relevant = (later.join(seen, ["user_id", "video_name"], "left_anti").join(seen, "user_id", "left_semi")
                .join(seen, "video_name", "left_semi").select("user_id", "video_name").checkpoint())
    return seen, relevant


def popular_hits(seen: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Relevant pairs among each user's ``k`` most popular videos that they hadn't played.

    A video's place in a user's list is its place among all videos less the
    played ones before it, so no list is written out.
    """
    # One row per title: ranking them in one partition is cheap.
    ranked = seen.groupBy("video_name").agg(F.sum("plays").alias("n")).select(
        "video_name", F.row_number().over(Window.orderBy(F.desc("n"), "video_name")).alias("place"))
    played = seen.join(relevant, "user_id", "left_semi").select("user_id", "video_name", F.lit(1).alias("played"))
    both = played.union(relevant.select("user_id", "video_name", F.lit(0))).join(ranked, "video_name")
    skipped = F.sum("played").over(Window.partitionBy("user_id").orderBy("place"))
    return both.withColumn("own_place", F.col("place") - skipped).where((F.col("played") == 0) & (F.col("own_place") <= k)).select(
        "user_id", "video_name")


def model_hits(seen: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Relevant pairs among the ``k`` videos that a model of the training pairs ranks highest for each user."""
    users, videos = dense_ids(seen, "user_id", "u"), dense_ids(seen, "video_name", "i")
    data = seen.join(users, "user_id").join(videos, "video_name").select("u", "i", "strength").checkpoint()
    asked = relevant.join(users, "user_id").join(videos, "video_name").select("u", "i", "user_id", "video_name")
    found = best_unseen(fit_als(data), asked.select("u").distinct(), data, videos.select("i"), k)
    order = Window.partitionBy("u").orderBy(F.desc("score"), "i")
    picks = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return asked.join(picks, ["u", "i"], "left_semi").select("user_id", "video_name")


def recommender_backtest(plays: DataFrame, split_date, k: int = 10) -> DataFrame:
    """One row: users and pairs to be found, and what popularity and the learned model find with ``k`` picks each.

    A pair of user and video is relevant if the user played the video from
    ``split_date`` on but not before, and both have plays before it. Recall is
    null where there is none.
    """
    shared_dir(plays.sparkSession)
    seen, relevant = new_plays(plays, split_date)
    users = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("n"), F.lit(0)).alias("relevant")).first()

    found = [f(seen, relevant, k).count() if users["relevant"] else 0 for f in (popular_hits, model_hits)]
    one = plays.sparkSession.createDataFrame([(*users, *found)], "users long, relevant long, popular_hits long, model_hits long")

    def recall(name: str):
        return F.try_divide(F.col(name), F.col("relevant")).cast("double")

    return one.select("users", "relevant", "popular_hits", recall("popular_hits").alias("popular_recall"),
                      "model_hits", recall("model_hits").alias("model_recall"))
