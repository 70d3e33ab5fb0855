"""Data-quality reports on the raw play export: validation, lateness, duplicates, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.functions.countries import with_canonical_country
from playlens.operators.joins import broadcast_if_small

PCT = "video_watched_percentage"

# Validation checks of the raw play export, in report order.
CHECKS = ["malformed_date", "missing_date", "missing_hour", "hour_out_of_range", "missing_user",
          "repeated_event", "fraction_out_of_range", "unknown_video"]


def play_validation_report(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows failing each check (all eight checks, zero when none fail) and their share.

    Rows are flagged and summed in the scan stage (the catalogue names are a
    bounded broadcast). Only the event ids are shuffled, to count the distinct ones.
    """
    names = catalog.select(F.col("video_name").alias("_cat")).distinct().withColumn("_known", F.lit(True))
    flagged = raw.join(broadcast_if_small(names), raw.video_name == names._cat, "left")
    p, h = F.col(PCT), F.col("event_hour")
    flags = {
        "malformed_date": C.is_malformed_date("event_date"),
        "missing_date": C.null_if_marker("event_date").isNull(),
        "missing_hour": h.isNull(),
        "hour_out_of_range": (h < 0) | (h > 23),
        "missing_user": F.col("user_id").isNull(),
        "fraction_out_of_range": F.isnan(p) | (p < 0) | (p > 1),
        "unknown_video": F.col("video_name").isNotNull() & F.col("_known").isNull(),
    }
    counts = flagged.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in flags.items()])
    ids = raw.select("event_id").distinct().agg(F.count(F.lit(1)).alias("_ids"))
    # Both have one row.
    one = counts.crossJoin(F.broadcast(ids)).withColumn("repeated_event", F.col("_rows") - F.col("_ids"))
    rows = F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).cast("bigint").alias("rows")) for k in CHECKS])
    return (one.select("_rows", F.explode(rows).alias("r")).select("r.*", "_rows")
            .select("check", "rows", F.try_divide(F.col("rows"), F.col("_rows")).cast("double").alias("share")))


def late_arrival_report(plays: DataFrame) -> DataFrame:
    """Per play date: plays on time (< 1h), within a day, later, and the worst delay in hours."""
    dated = plays.where(F.col("event_date").isNotNull())
    delay = C.micros_between(C.event_instant("event_date", "event_hour"), "received_at")
    hour = 3_600_000_000
    return (dated.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_if(delay < hour).alias("within_1h"),
                 F.count_if(delay < 24 * hour).alias("within_24h"),
                 F.count_if(delay >= 24 * hour).alias("later"),
                 (F.max(delay) / hour).alias("max_delay_hours")))


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Per arrival date: rows, and repeats of an earlier delivery as exact copies or re-sends.

    The original of an event is one row with its least received_at; a repeat
    is exact when it equals the original in every column (null-safe).
    """
    cols = raw.columns
    row = F.struct(*cols)
    w = Window.partitionBy("event_id").orderBy(F.col("received_at").asc(), F.xxhash64(*cols).asc())
    ranked = (raw.withColumn("_rn", F.row_number().over(w))
              .withColumn("_first", F.first(row).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    is_repeat = F.col("_rn") > 1
    exact = is_repeat & row.eqNullSafe(F.col("_first"))
    return (ranked.groupBy(F.to_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(exact).alias("repeats_exact"),
                 F.count_if(is_repeat & ~exact).alias("repeats_resent")))


def catalog_orphan_videos(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Play video names with no exact catalogue title, with volume and a near match.

    Plays are first reduced to one row per name; the catalogue is a bounded
    dimension, so the name lookups are broadcast joins on that small result.
    """
    per_name = (plays.where(F.col("video_name").isNotNull())
                .groupBy("video_name")
                .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users")))
    exact = catalog.select("video_name").distinct()
    near = (catalog.groupBy(F.lower(F.trim("video_name")).alias("_key"))
            .agg(F.min("class_id").alias("near_match_class_id")))
    orphans = per_name.join(broadcast_if_small(exact), "video_name", "left_anti")
    return (orphans.withColumn("_key", F.lower(F.trim("video_name")))
            .join(broadcast_if_small(near), "_key", "left")
            .select("video_name", "plays", "users", "near_match_class_id"))


def country_normalization(plays: DataFrame, members: DataFrame, updates: DataFrame) -> DataFrame:
    """Every distinct free-text country with its canonical country and where it occurs.

    Each source is first reduced to its distinct texts with counts, so the
    union and the mapping work on a handful of rows per spelling.
    """
    def counts(df: DataFrame, column: str, name: str) -> DataFrame:
        return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("country_text"))
                .agg(F.count(F.lit(1)).alias(name)))

    parts = [counts(plays, "user_country", "plays"), counts(members, "country", "members"),
             counts(updates, "country", "updates")]
    merged = parts[0].join(parts[1], "country_text", "full").join(parts[2], "country_text", "full")
    return with_canonical_country(merged, "country_text", "canonical_country").select(
        "country_text", "canonical_country", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("plays", "members", "updates")])


def plays_by_country(plays: DataFrame) -> DataFrame:
    """Plays, distinct users and mean watched fraction per canonical country (null: unknown)."""
    return (with_canonical_country(plays.select("user_country", "user_id", PCT), "user_country", "country").groupBy("country")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"),
                 F.avg(PCT).alias("mean_watched")))
