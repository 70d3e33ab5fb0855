"""Approximate profiling for full-history runs: sketches instead of exact state.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both merge map-side partial sketches, so memory per
group stays fixed however many rows or distinct values a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.profiling import NUMERIC_PLAY_COLUMNS

# Relative standard deviation of the distinct-count sketch (error bound well inside 5%).
DISTINCT_RSD = 0.01
# Size (base-2 logarithm) of stored user sketches: a relative error of about 0.8%.
USER_SKETCH_SIZE = 14
# Titles that the frequent-items sketch counts at a time.
TRACKED_ITEMS = 10_000
# Percentile accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_unique_users_daily(df: DataFrame, user: str = "user_id") -> DataFrame:
    return (df.where(F.col(user).isNotNull() & F.col("event_date").isNotNull())
            .groupBy("event_date")
            .agg(F.approx_count_distinct(user, DISTINCT_RSD).alias("approx_users"),
                 F.count(F.lit(1)).alias("plays")))


def approx_quantiles(values: DataFrame, column: str, qs: Sequence[float]) -> DataFrame:
    """Exact count and approximate quantiles (actual values of the column) in one pass."""
    return values.agg(F.count(column).alias("n"),
                      F.percentile_approx(column, list(qs), QUANTILE_ACCURACY).alias("q"))


def approx_plays_per_user_quantiles(per_user: DataFrame) -> DataFrame:
    q = approx_quantiles(per_user, "plays", [0.5, 0.9, 0.99])
    return q.select(F.col("n").alias("users"), F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def approx_quartiles_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_PLAY_COLUMNS) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(f"q{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                              F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"),
                              F.col(f"q{i}")[2].alias("p75")) for i, c in enumerate(columns)])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def heavy_hitter_videos(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Videos with at least ``share`` of all named plays, from a summary of fixed size.

    Every play passes a frequent-items sketch, which counts at most
    ``TRACKED_ITEMS`` titles at a time and merges across tasks. Its counts are
    never too low and at most 0.03% of all plays too high, so every video from
    ``share`` on appears; with fewer titles than it tracks they are exact.
    """
    named = df.where(F.col("video_name").isNotNull())
    most = F.expr(f"approx_top_k(video_name, {int(1.1 / share)}, {TRACKED_ITEMS})")
    found = named.agg(F.count(F.lit(1)).alias("_n"), most.alias("_top")).select("_n", F.inline("_top"))
    return found.where(F.col("count") >= F.col("_n") * share).select(
        F.col("item").alias("video_name"), F.col("count").alias("approx_plays"))


def user_sketches(df: DataFrame) -> DataFrame:
    """A theta sketch of the users of every date, hour and country, and nothing else about them.

    Case and white space around the country don't matter. Sketches can be
    united and intersected, so distinct users of any dates and hours follow
    from them; a user's own rows don't.
    """
    country = F.lower(F.regexp_replace("user_country", r"^[\s\u00A0]+|[\s\u00A0]+$", ""))
    return (df.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
            .groupBy("event_date", "event_hour", country.alias("country"))
            .agg(F.theta_sketch_agg("user_id", USER_SKETCH_SIZE).alias("users")))


def returning_users(sketches: DataFrame, first: tuple, second: tuple, hours: Sequence[int] | None = None) -> DataFrame:
    """Per country: estimated users in the first range of dates, the second, both and either.

    Ranges include both ends. ``hours`` limits the hours of the day; without it
    plays of unknown hour count too.
    """
    if hours is not None:
        sketches = sketches.where(F.col("event_hour").isin(list(hours)))
    inside = [F.col("event_date").between(F.lit(a), F.lit(b)) for a, b in (first, second)]
    none = F.lit(0).cast("long")
    united = sketches.where(inside[0] | inside[1]).groupBy("country").agg(
        *[F.theta_union_agg(F.when(i, F.col("users")), USER_SKETCH_SIZE).alias(name) for i, name in zip(inside, ("first", "second"))],
        F.theta_union_agg("users", USER_SKETCH_SIZE).alias("either"))
    return united.select(
        "country", F.coalesce(F.theta_sketch_estimate("first"), none).alias("first_users"),
        F.coalesce(F.theta_sketch_estimate("second"), none).alias("second_users"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("first", "second")), none).alias("both_users"),
        F.theta_sketch_estimate("either").alias("either_users"))
