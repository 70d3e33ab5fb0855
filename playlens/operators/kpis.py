"""Headline engagement KPIs.

``kpi_summary`` runs in one scan and two aggregation levels, with no
distinct aggregate (which Spark would plan with an ``Expand`` that multiplies
rows): the plays are first aggregated per user (partial aggregation on the
map side absorbs hot users such as a shared studio account), and the
per-user rows are then reduced to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.columns import round_half_even, week_start

PCT = "video_watched_percentage"


def plays_per_user(df: DataFrame, user: str = "user_id") -> DataFrame:
    """Rows per user, with the first and last play date.

    The null user (when ids are kept null) is left out.
    """
    return (df.where(F.col(user).isNotNull())
            .groupBy(user)
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.min("event_date").alias("first_date"),
                 F.max("event_date").alias("last_date")))


def per_user_summary(df: DataFrame, user: str = "user_id") -> DataFrame:
    """Per-user partial sums that every global KPI can be derived from."""
    return (df.groupBy(user)
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.max(PCT).alias("best_pct"),
                 F.sum(PCT).alias("sum_pct"), F.count(PCT).alias("n_pct"),
                 F.sum("video_rating").alias("sum_rating"), F.count("video_rating").alias("n_rating"),
                 F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date")))


def kpi_summary(df: DataFrame, thresholds: Sequence[float] = (0.9, 0.8, 0.5), q: float = 0.9,
                user: str = "user_id") -> DataFrame:
    """One row: date range, users, plays, plays per user, means and reach.

    Users are the distinct non-null ids; on the cleaned table plays without a
    user form the 'Desconocido' user. Reach at t is the share of users with at
    least one play whose watched fraction is >= t. Empty input gives zero
    counts and null ratios.
    """
    users = per_user_summary(df, user)
    has_user = F.col(user).isNotNull()
    n_users = F.count_if(has_user)
    aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        n_users.alias("unique_users"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("events"),
        F.avg(F.when(has_user, F.col("plays"))).alias("mean_plays_per_user"),
        F.percentile(F.when(has_user, F.col("plays")), F.lit(q)).alias("p90_plays_per_user"),
        F.try_divide(F.sum("sum_pct"), F.sum("n_pct")).alias("mean_watched"),
        F.try_divide(F.sum("sum_rating"), F.sum("n_rating")).alias("mean_rating"),
    ]
    for t in thresholds:
        name = f"reach_{int(round(t * 100))}"
        aggs.append(F.try_divide(F.count_if(has_user & (F.col("best_pct") >= t)), n_users)
                    .cast("double").alias(name))
    return users.agg(*aggs)


def filter_threshold(df: DataFrame, column: str, minimum: float) -> DataFrame:
    """Rows with ``column >= minimum``; nulls never pass."""
    return df.where(F.col(column) >= minimum)


def threshold_reach(df: DataFrame, thresholds: Sequence[float] = (0.9, 0.8, 0.5), user: str = "user_id"
                    ) -> DataFrame:
    """Share of users with at least one play at or above each threshold (one row)."""
    per_user = df.where(F.col(user).isNotNull()).groupBy(user).agg(F.max(PCT).alias("best"))
    n = F.count(F.lit(1))
    return per_user.agg(*[F.try_divide(F.count_if(F.col("best") >= t), n).cast("double")
                          .alias(f"reach_{int(round(t * 100))}") for t in thresholds])


def percent_of_total(part, total, digits: int = 1):
    """``part / total * 100`` rounded with ties to even; null when total is 0."""
    return round_half_even(F.try_divide(part, total) * 100, digits)


def weekly_kpis(df: DataFrame, q: float = 0.9, thresholds: Sequence[float] = (0.9, 0.8, 0.5),
                user: str = "user_id") -> DataFrame:
    """The headline figures per Monday week: two aggregation levels, (week, user) then week."""
    dated = df.where(F.col("event_date").isNotNull())
    per = (dated.groupBy(week_start("event_date").alias("week_start"), user)
           .agg(F.count(F.lit(1)).alias("plays"), F.max(PCT).alias("best"),
                F.sum(PCT).alias("s_pct"), F.count(PCT).alias("n_pct"),
                F.sum("video_rating").alias("s_rating"), F.count("video_rating").alias("n_rating")))
    has_user = F.col(user).isNotNull()
    n = F.count_if(has_user)
    return per.groupBy("week_start").agg(
        n.alias("users"), F.sum("plays").alias("plays"),
        F.avg(F.when(has_user, F.col("plays"))).alias("mean_plays_per_user"),
        F.percentile(F.when(has_user, F.col("plays")), F.lit(q)).alias("p90_plays_per_user"),
        (F.sum("s_pct") / F.sum("n_pct")).alias("mean_watched"),
        (F.sum("s_rating") / F.sum("n_rating")).alias("mean_rating"),
        *[F.try_divide(F.count_if(has_user & (F.col("best") >= t)), n).cast("double")
          .alias(f"reach_{int(round(t * 100))}") for t in thresholds])
