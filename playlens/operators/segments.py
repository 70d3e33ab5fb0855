"""Audience segments: weekly activity level by age band and gender.

Users are summarised in two aggregation levels, (user, week) and then user,
so the count of active weeks needs no distinct aggregate and a hot user is
reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import columns as C

# Age bands: label, lowest age, highest age (None: no upper bound).
AGE_BANDS = [("18-24", 18, 24), ("25-34", 25, 34), ("35-49", 35, 49), ("50+", 50, None)]

# Activity levels by plays per active week, listed in tie-break order.
LEVELS = ["High", "Medium", "Low"]


def age_band_order(age) -> F.Column:
    a = C.col(age)
    expr = None
    for i, (_, lo, hi) in enumerate(AGE_BANDS, start=1):
        cond = (a >= lo) if hi is None else ((a >= lo) & (a <= hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def activity_level(plays_per_week) -> F.Column:
    x = C.col(plays_per_week)
    return F.when(x >= 6, "High").when(x >= 3, "Medium").when(x >= 1, "Low")


def user_activity(df: DataFrame, user: str = "user_id") -> DataFrame:
    """Per user: plays, active Monday weeks, greatest age, single gender, level."""
    known = df.where(F.col(user).isNotNull() & F.col("event_date").isNotNull())
    per_week = (known.groupBy(user, C.week_start("event_date").alias("wk"))
                .agg(F.count(F.lit(1)).alias("plays"), F.max("user_age").alias("age"),
                     F.min("user_gender_identity").alias("g_lo"), F.max("user_gender_identity").alias("g_hi")))
    per_user = (per_week.groupBy(user)
                .agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("weeks"), F.max("age").alias("age"),
                     F.min("g_lo").alias("g_lo"), F.max("g_hi").alias("g_hi")))
    return (per_user
            .withColumn("level", activity_level(F.floor(F.col("plays") / F.col("weeks"))))
            .withColumn("gender", F.when(F.col("g_lo") == F.col("g_hi"), F.col("g_lo")))
            .withColumn("band_order", age_band_order("age")))


def _dominant(grouped: DataFrame, keys: list[str]) -> DataFrame:
    return grouped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        *[F.count_if(F.col("level") == lv).alias(f"_{lv}") for lv in LEVELS])


def age_segment_activity(df: DataFrame, user: str = "user_id") -> DataFrame:
    """Per age band (always four rows): users and their dominant activity level."""
    users = user_activity(df, user).where(F.col("band_order").isNotNull())
    counts = _dominant(users, ["band_order"])
    spine = df.sparkSession.createDataFrame([(i, b[0]) for i, b in enumerate(AGE_BANDS, start=1)],
                                            "band_order int, age_band string")
    # Both sides hold at most four rows.
    return (spine.join(F.broadcast(counts), "band_order", "left")
            .select("age_band", "band_order", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    C.dominant_labels({lv: f"_{lv}" for lv in LEVELS}, LEVELS).alias("dominant_level")))


def gender_age_segment_activity(df: DataFrame, user: str = "user_id") -> DataFrame:
    """Per (gender, age band) with users: users and their dominant activity level."""
    users = user_activity(df, user).where(F.col("band_order").isNotNull())
    counts = _dominant(users, ["gender", "band_order"])
    labels = C.label_of("band_order", [b[0] for b in AGE_BANDS])
    return counts.select("gender", labels.alias("age_band"), F.col("band_order").cast("int"), "users",
                         C.dominant_labels({lv: f"_{lv}" for lv in LEVELS}, LEVELS).alias("dominant_level"))


def preference_profiles(df: DataFrame, user: str = "user_id") -> DataFrame:
    """One row per user: activity, favourite style and intensity, completion, age band and gender.

    Of equally frequent styles the first by name counts; equally frequent
    intensities are all named. The gender is known if a user's plays agree on it.
    """
    known = df.where(F.col(user).isNotNull())
    levels = ["Low", "Medium", "High"]
    per_week = known.groupBy(user, C.week_start("event_date").alias("week")).agg(
        F.count(F.lit(1)).alias("plays"), F.max("event_date").alias("last_date"), F.sum("video_watched_percentage").alias("watched"),
        F.count("video_watched_percentage").alias("n_watched"), F.max("user_age").alias("age"),
        F.min("user_gender_identity").alias("g_lo"), F.max("user_gender_identity").alias("g_hi"),
        *[F.count_if(C.normalize_intensity("class_intensity") == lv).alias(f"_{lv}") for lv in levels])
    dated = F.sum(F.when(F.col("week").isNotNull(), F.col("plays")))
    per_user = per_week.groupBy(user).agg(
        F.sum("plays").alias("plays"), F.max("last_date").alias("last_date"), F.try_divide(dated, F.count("week")).alias("plays_per_week"),
        F.try_divide(F.sum("watched"), F.sum("n_watched")).alias("mean_watched"), F.max("age").alias("age"),
        F.min("g_lo").alias("g_lo"), F.max("g_hi").alias("g_hi"), *[F.sum(f"_{lv}").alias(f"_{lv}") for lv in levels])
    styles = known.where(F.col("class_rhythms").isNotNull()).groupBy(user, "class_rhythms").agg(F.count(F.lit(1)).alias("n"))
    favourite = styles.groupBy(user).agg(F.min(F.struct((-F.col("n")).alias("below"), "class_rhythms"))["class_rhythms"].alias("favourite_rhythm"))
    return per_user.join(favourite, user, "left").select(
        user, "plays", "last_date", F.col("plays_per_week").cast("double").alias("plays_per_week"),
        activity_level(F.floor("plays_per_week")).alias("activity_level"), "mean_watched", "favourite_rhythm",
        C.dominant_labels({lv: f"_{lv}" for lv in levels}, levels).alias("favourite_intensity"), C.label_of(age_band_order("age"), [b[0] for b in AGE_BANDS]).alias("age_band"),
        F.when(F.col("g_lo") == F.col("g_hi"), F.col("g_lo")).alias("gender"))
