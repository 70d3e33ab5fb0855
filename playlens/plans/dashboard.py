"""The recommender monitoring dashboard, refreshed in one run.

All cards are computed from the same snapshot: every table is listed or copied
once at the start and all cards read that state, so they agree with each other
even while the sources keep growing. Plays come from the stored play table;
app events, impressions, clicks and the catalogue are copied to a fresh folder.
The result is long form: one row per (section, card, metric).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import content, monitoring, quality, recommendations, segments
from playlens.plans.monitoring import SPLIT_DATE
from playlens.plans.plays import plays
from playlens.sources.play_export import SORTED_SHARE
from playlens.sources.tables import read_table, table_path, task_shares
from playlens.sources.workspace import materialize, run_dir

CARD_SCHEMA = ["section", "card", "metric", "value", "label"]


def _card(df: DataFrame, section: str, card: str, metrics: dict[str, str], label=None) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in
                     metrics.items()])
    lab = F.lit(None).cast("string") if label is None else F.col(label).cast("string")
    return (df.select(lab.alias("label"), F.explode(rows).alias("r"))
            .select(F.lit(section).alias("section"), F.lit(card).alias("card"), "r.metric", "r.value", "label"))


def dashboard_cards(play_table: DataFrame, events: DataFrame, impressions: DataFrame, clicks: DataFrame,
                    catalog: DataFrame, raw_plays: DataFrame, split_date=SPLIT_DATE) -> DataFrame:
    cards = [
        _card(monitoring.engagement_vs_baseline(play_table, split_date), "business", "engagement",
              {"current_mean_watched": "current_mean_watched", "baseline_mean_watched": "baseline_mean_watched",
               "diff_points": "diff_points"}),
        _card(monitoring.churn_vs_baseline(play_table, split_date), "business", "churn",
              {"current_churn": "current_churn", "baseline_churn": "baseline_churn", "diff_points": "diff_points"}),
        _card(monitoring.event_volume_vs_baseline(events, split_date), "business", "event_volume",
              {"current_events": "current_events", "relative_change": "relative_change"}),
        _card(recommendations.recommendation_ctr(impressions, clicks), "model", "ctr",
              {"ctr": "ctr", "target": "target", "meets_target": "meets_target"}),
        _card(recommendations.catalog_coverage(impressions, catalog)
              .agg(F.min("coverage").alias("min_cov"), F.avg("coverage").alias("mean_cov")),
              "model", "catalog_coverage", {"min_daily_coverage": "min_cov", "mean_daily_coverage": "mean_cov"}),
        _card(monitoring.data_drift_psi(play_table, split_date), "data_quality", "drift",
              {"psi": "psi", "drift_alert": "drift_alert"}),
        _card(monitoring.daily_event_consistency(events).groupBy("event_date").agg(F.sum("events").alias("events")),
              "data_quality", "feed_last_7_days", {"events": "events"}, "event_date"),
        _card(segments.age_segment_activity(play_table).withColumn("segment", F.concat_ws(": ", "age_band", "dominant_level")),
              "business", "age_segments", {"users": "users"}, "segment"),
        _card(content.engagement_distribution(play_table), "business", "engagement_distribution",
              {"plays": "plays", "users": "users"}, "band"),
        _card(content.top_rhythms(play_table, 5), "business", "top_rhythms",
              {"share_pct": "share_pct", "rank": "rank"}, "rhythm"),
        _card(quality.play_validation_report(raw_plays, catalog), "data_quality", "validation",
              {"rows": "rows", "share": "share"}, "check"),
    ]
    out = cards[0]
    for c in cards[1:]:
        out = out.unionByName(c)
    return out


def dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every dashboard card from one snapshot of the inputs."""
    out = run_dir(spark, "dashboard_snapshot")
    raw = read_table(spark, tables_dir, "video_watched")
    play_table = plays(spark, tables_dir)
    # Dealt by size first, so that each task can sort its events in memory.
    partitions = task_shares(spark, table_path(tables_dir, "app_events"), SORTED_SHARE)
    events = materialize(read_table(spark, tables_dir, "app_events").repartition(partitions, "event_id").dropDuplicates(["event_id"]),
                         f"{out}/events")
    impressions, clicks, catalog = [materialize(read_table(spark, tables_dir, name), f"{out}/{name}")
                                    for name in ("rec_impressions", "rec_clicks", "class_catalog")]
    cards = dashboard_cards(play_table, events, impressions, clicks, catalog, raw)
    return materialize(cards, f"{out}/cards")
