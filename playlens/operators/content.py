"""Content performance: completion buckets, per-video totals and rankings.

Rankings aggregate per video first (partial aggregation map-side), then take
the best k with ``orderBy(...).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: each task keeps its own top k and only k rows per
task reach the final merge; no full sort of the videos happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import columns as C

PCT = "video_watched_percentage"


def _rank_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """Best k rows by ``order`` (a total order), with rank 1..k attached."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def bucket_summary(df: DataFrame, order_col, labels: list[str], label_name: str, order_name: str,
                   user: str = "user_id", count_null_user: bool = True) -> DataFrame:
    """Rows and distinct users per bucket, always one row per label.

    One pass: rows are aggregated per user with one count per bucket, then
    the per-user rows are reduced to one row and unpivoted. Also returns the
    number of distinct (non-null) users of the whole input as ``all_users``.
    """
    n = len(labels)
    b = order_col.alias("_b")
    per_user = (df.select(F.col(user).alias("_u"), b)
                .groupBy("_u")
                .agg(*[F.count_if(F.col("_b") == i).alias(f"_n{i}") for i in range(1, n + 1)]))
    has_user = F.col("_u").isNotNull()
    totals = per_user.agg(
        F.count_if(has_user).alias("all_users"),
        *[F.coalesce(F.sum(F.col(f"_n{i}") if count_null_user else F.when(has_user, F.col(f"_n{i}"))),
                     F.lit(0)).cast("bigint").alias(f"_e{i}") for i in range(1, n + 1)],
        *[F.count_if(has_user & (F.col(f"_n{i}") > 0)).alias(f"_s{i}") for i in range(1, n + 1)],
    )
    rows = F.array(*[F.struct(F.lit(labels[i - 1]).alias(label_name), F.lit(i).alias(order_name),
                              F.col(f"_e{i}").alias("events"), F.col(f"_s{i}").alias("users"))
                     for i in range(1, n + 1)])
    return totals.select("all_users", F.explode(rows).alias("r")).select("r.*", "all_users")


def completion_summary(df: DataFrame, close_last: bool = False) -> DataFrame:
    """Plays and distinct users per completion bucket, with share of all users.

    Buckets are left-closed on the watched fraction; without ``close_last`` a
    fraction of exactly 1 falls in no bucket. The share is over all distinct
    users of the input, rounded to one decimal with ties to even.
    """
    labels = [b[0] for b in C.COMPLETION_BUCKETS]
    s = bucket_summary(df, C.completion_bucket_order(PCT, close_last), labels, "bucket", "bucket_order")
    return s.select(
        "bucket", "bucket_order",
        F.col("events").alias("total_events"),
        F.col("users").alias("unique_users"),
        C.round_half_even(F.try_divide(F.col("users"), F.col("all_users")) * 100, 1).alias("share_users_pct"))


def engagement_distribution(df: DataFrame) -> DataFrame:
    """Plays and distinct non-null users in the four consumption bands."""
    s = bucket_summary(df, C.engagement_band_order(PCT), C.ENGAGEMENT_BANDS, "band", "band_order")
    return s.select("band", "band_order", F.col("events").alias("plays"), "users")


def video_totals(df: DataFrame) -> DataFrame:
    """Per exact video name: plays, watched minutes (0 if none) and distinct users."""
    return (df.groupBy("video_name")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.coalesce(F.sum(C.watched_minutes()), F.lit(0.0)).alias("minutes"),
                 F.count_distinct("user_id").alias("users")))


def top_videos_by_plays(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most played videos; ties by name in binary order."""
    per_video = df.groupBy("video_name").agg(F.count(F.lit(1)).alias("plays"))
    ranked = _rank_top(per_video, k, [F.col("plays").desc(), F.col("video_name").asc()])
    return ranked.select("rank", "video_name", "plays")


def top_videos_by_minutes(df: DataFrame, k: int = 10) -> DataFrame:
    """The k videos with the most watched minutes (rounded to 6 decimals)."""
    per_video = df.groupBy("video_name").agg(
        F.round(F.coalesce(F.sum(C.watched_minutes()), F.lit(0.0)), 6).alias("minutes"))
    ranked = _rank_top(per_video, k, [F.col("minutes").desc(), F.col("video_name").asc()])
    return ranked.select("rank", "video_name", "minutes")


def duration_vs_completion(df: DataFrame, bins: int = 20) -> DataFrame:
    """Plays per (exact length, fraction bin of width 1/bins, left-closed)."""
    p = F.col(PCT)
    k = F.floor(p * bins)
    k = F.when(k / bins > p, k - 1).when((k + 1) / bins <= p, k + 1).otherwise(k)
    return (df.where(F.col("video_length_min").isNotNull() & p.isNotNull())
            .groupBy(F.col("video_length_min").alias("length_min"), (k / bins).alias("fraction_bin"))
            .agg(F.count(F.lit(1)).alias("plays")))


def video_performance(df: DataFrame) -> DataFrame:
    """Per named video: plays, users, mean watched, completion rate, rating, minutes."""
    p = F.col(PCT)
    return (df.where(F.col("video_name").isNotNull())
            .groupBy("video_name")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("user_id").alias("users"),
                 F.avg(p).alias("mean_watched"),
                 F.try_divide(F.count_if(p >= 1), F.count(p)).cast("double").alias("completion_rate"),
                 F.count("video_rating").alias("rated_plays"),
                 F.avg("video_rating").alias("mean_rating"),
                 F.coalesce(F.sum(C.watched_minutes()), F.lit(0.0)).alias("minutes")))


def rhythm_intensity_minutes(df: DataFrame) -> DataFrame:
    """Plays and watched minutes per (rhythm, canonical intensity); nulls form groups."""
    return (df.groupBy(F.col("class_rhythms").alias("rhythm"),
                       C.normalize_intensity("class_intensity").alias("intensity"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.coalesce(F.sum(C.watched_minutes()), F.lit(0.0)).alias("minutes")))


def top_rhythms(df: DataFrame, k: int = 5) -> DataFrame:
    """The k rhythms with most plays: share of all plays and dominant intensity."""
    inten = C.normalize_intensity("class_intensity")
    # One row per rhythm (null included); the total over these few rows is
    # every play, so the plays are scanned once.
    per_rhythm = (df.groupBy(F.col("class_rhythms").alias("rhythm"))
                  .agg(F.count(F.lit(1)).alias("plays"),
                       *[F.count_if(inten == i).alias(f"_{i}") for i in C.INTENSITIES])
                  .withColumn("all_plays", F.sum("plays").over(Window.partitionBy())))
    ranked = _rank_top(per_rhythm.where(F.col("rhythm").isNotNull()), k,
                       [F.col("plays").desc(), F.col("rhythm").asc()])
    return (ranked
            .select("rank", "rhythm", "plays",
                    (F.col("plays") / F.col("all_plays") * 100).alias("share_pct"),
                    C.dominant_labels({i: f"_{i}" for i in C.INTENSITIES}, C.INTENSITIES)
                    .alias("dominant_intensity")))


def trending_videos_hourly(df: DataFrame, k: int = 3) -> DataFrame:
    """The k most played videos of every (date, hour), ties by name."""
    per = (df.where(F.col("event_date").isNotNull() & F.col("event_hour").isNotNull()
                    & F.col("video_name").isNotNull())
           .groupBy("event_date", "event_hour", "video_name")
           .agg(F.count(F.lit(1)).alias("plays")))
    w = Window.partitionBy("event_date", "event_hour").orderBy(F.col("plays").desc(), F.col("video_name").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("event_date", "event_hour", "rank", "video_name", "plays"))


def completion_by_length(df: DataFrame) -> DataFrame:
    """Per exact video length: plays, mean watched fraction and share of plays watched to the end."""
    p = F.col(PCT)
    return (df.where(F.col("video_length_min").isNotNull())
            .groupBy(F.col("video_length_min").alias("length_min"))
            .agg(F.count(F.lit(1)).alias("plays"), F.avg(p).alias("mean_watched"),
                 F.try_divide(F.count_if(p >= 1), F.count(p)).cast("double").alias("completion_rate")))
