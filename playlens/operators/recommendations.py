"""Recommendation logs: click-through, attribution, coverage and conversion.

Impressions and clicks meet on ``impression_id``. Both sides are reduced to
one row per impression before the join (duplicate impression rows and
double taps collapse map-side), so the join shuffles each side once on the
same key and the sort-merge join needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators.joins import broadcast_if_small

IMPRESSION_COLUMNS = ["impression_id", "user_id", "class_id", "slate_position", "model_version", "served_at"]


def unique_impressions(impressions: DataFrame) -> DataFrame:
    """One row per impression_id (repeated rows are exact copies)."""
    return impressions.dropDuplicates(["impression_id"])


def clicks_per_impression(clicks: DataFrame) -> DataFrame:
    return (clicks.groupBy("impression_id")
            .agg(F.min("clicked_at").alias("first_click_at"), F.count(F.lit(1)).alias("clicks")))


def clicked_flags(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Unique impressions with a boolean ``clicked`` (any click, whatever its time)."""
    clicked_ids = clicks.select("impression_id").distinct().withColumn("clicked", F.lit(True))
    return (unique_impressions(impressions).join(clicked_ids, "impression_id", "left")
            .withColumn("clicked", F.coalesce("clicked", F.lit(False))))


def recommendation_ctr(impressions: DataFrame, clicks: DataFrame, target: float = 0.15) -> DataFrame:
    """Impressions, clicked impressions, CTR and whether it meets ``target``."""
    f = clicked_flags(impressions, clicks)
    return (f.agg(F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicked_impressions"))
            .withColumn("ctr", F.try_divide(F.col("clicked_impressions"), F.col("impressions")).cast("double"))
            .withColumn("target", F.lit(target))
            .withColumn("meets_target", F.col("ctr") >= F.col("target")))


def ctr_by_position_and_model(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    f = clicked_flags(impressions, clicks)
    return (f.groupBy("model_version", "slate_position")
            .agg(F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicked"))
            .withColumn("ctr", F.try_divide(F.col("clicked"), F.col("impressions")).cast("double")))


def attribute_clicks(impressions: DataFrame, clicks: DataFrame):
    """(attributed, unmatched): one row per clicked impression, and clicks naming no impression."""
    imps = unique_impressions(impressions).select(*IMPRESSION_COLUMNS)
    per_imp = clicks_per_impression(clicks)
    attributed = (imps.join(per_imp, "impression_id", "inner")
                  .withColumn("seconds_to_click", C.seconds_between("served_at", "first_click_at"))
                  .select(*IMPRESSION_COLUMNS, "first_click_at", "clicks", "seconds_to_click"))
    unmatched = clicks.join(imps.select("impression_id"), "impression_id", "left_anti")
    return attributed, unmatched


def catalog_coverage(impressions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per serving date: active catalogue classes recommended at least once, over catalogue size."""
    active = catalog.where(F.col("active")).select("class_id").distinct()
    size = active.count()
    shown = impressions.select(F.to_date("served_at").alias("served_date"), "class_id").distinct()
    days = shown.select("served_date").distinct()
    in_cat = (shown.join(broadcast_if_small(active), "class_id", "left_semi")
              .groupBy("served_date").agg(F.count(F.lit(1)).alias("recommended_classes")))
    return (days.join(in_cat, "served_date", "left")
            .select("served_date", F.coalesce("recommended_classes", F.lit(0)).cast("bigint")
                    .alias("recommended_classes"),
                    F.lit(size).cast("bigint").alias("catalog_size"))
            .withColumn("coverage", F.try_divide(F.col("recommended_classes"), F.col("catalog_size"))
                        .cast("double")))


def click_to_play_conversion(impressions: DataFrame, clicks: DataFrame, catalog: DataFrame,
                             events: DataFrame, hours: int = 24) -> DataFrame:
    """Per model: clicked impressions, and those whose member watched the class within ``hours``."""
    attributed, _ = attribute_clicks(impressions, clicks)
    titles = catalog.select("class_id", F.col("video_name").alias("title"))
    clicked = attributed.join(broadcast_if_small(titles), "class_id", "left")
    watched = (events.where(C.normalize_event_name("event_name") == "VIDEO_WATCHED")
               .where(F.col("user_id").isNotNull() & F.col("video_name").isNotNull())
               .select(F.col("user_id").alias("w_user"), F.col("video_name").alias("w_title"),
                       F.col("event_time").alias("w_time")))
    cond = ((clicked.user_id == watched.w_user) & (clicked.title == watched.w_title)
            & (watched.w_time >= clicked.first_click_at)
            & (watched.w_time <= F.timestamp_add("HOUR", F.lit(hours), clicked.first_click_at)))
    converted = clicked.join(watched, cond, "left_semi").select("impression_id").withColumn("conv", F.lit(1))
    return (clicked.join(converted, "impression_id", "left")
            .groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("clicked"), F.count("conv").alias("converted"))
            .withColumn("conversion_rate", F.try_divide(F.col("converted"), F.col("clicked")).cast("double")))


def recommendation_recall(matched_plays: DataFrame, impressions: DataFrame, days: int = 7) -> DataFrame:
    """Per play date: watched (user, class) pairs, and those recommended in the ``days`` days before.

    Impressions become distinct (user, class, date) rows, each of which counts
    for the dates after it, so the join has equal keys only.
    """
    watched = (matched_plays.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()
                                   & F.col("class_id").isNotNull())
               .select("event_date", "user_id", "class_id").distinct())
    served = impressions.select("user_id", "class_id", F.to_date("served_at").alias("served")).distinct()
    recommended = served.select("user_id", "class_id", F.explode(F.sequence(
        F.date_add("served", 1), F.date_add("served", days))).alias("event_date")).distinct()
    hits = watched.join(recommended.withColumn("hit", F.lit(1)), ["event_date", "user_id", "class_id"], "left")
    return (hits.groupBy("event_date").agg(F.count(F.lit(1)).alias("watched"), F.count("hit").alias("recommended"))
            .withColumn("recall", F.col("recommended") / F.col("watched")))
