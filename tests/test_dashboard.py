"""Every card of the dashboard holds the figures of its own report."""

from __future__ import annotations

import pytest

from playlens.operators import cleaning, kpis
from playlens.plans import content, dashboard, monitoring, plays, quality


def test_cards_equal_their_reports(spark, sf001):
    cards = {}
    for r in dashboard.dashboard_snapshot(spark, sf001).collect():
        cards.setdefault(r.card, {})[r.metric, r.label] = r.value

    def one(report, *metrics):
        row = report(spark, sf001).first()
        return {(m, None): pytest.approx(float(row[m])) for m in metrics}

    def many(report, label, *metrics):
        return {(m, str(r[label])): pytest.approx(float(r[m])) for r in report(spark, sf001).collect() for m in metrics}

    assert cards["engagement"] == one(monitoring.engagement_vs_baseline, "current_mean_watched", "baseline_mean_watched", "diff_points")
    assert cards["churn"] == one(monitoring.churn_vs_baseline, "current_churn", "baseline_churn", "diff_points")
    assert cards["event_volume"] == one(monitoring.event_volume_vs_baseline, "current_events", "relative_change")
    assert cards["ctr"] == one(monitoring.recommendation_ctr, "ctr", "target", "meets_target")
    assert cards["drift"] == one(monitoring.data_drift_psi, "psi", "drift_alert")
    coverage = [r.coverage for r in monitoring.catalog_coverage(spark, sf001).collect()]
    assert cards["catalog_coverage"] == {("min_daily_coverage", None): min(coverage),
                                         ("mean_daily_coverage", None): pytest.approx(sum(coverage) / len(coverage))}
    assert cards["engagement_distribution"] == many(monitoring.engagement_distribution, "band", "plays", "users")
    assert cards["top_rhythms"] == many(content.top_rhythms, "rhythm", "share_pct", "rank")
    days = {}
    for r in monitoring.daily_event_consistency(spark, sf001).collect():
        days["events", str(r.event_date)] = days.get(("events", str(r.event_date)), 0) + r.events
    assert cards["feed_last_7_days"] == days
    assert cards["age_segments"] == {("users", f"{r.age_band}: {r.dominant_level}"): r.users
                                     for r in monitoring.age_segment_activity(spark, sf001).collect()}
    assert cards["validation"].keys() == {(m, r.check) for r in quality.play_validation_report(spark, sf001).collect() for m in ("rows", "share")}


def test_selected_columns_and_thresholds(spark, sf001):
    table = plays.plays(spark, sf001)
    assert cleaning.select_columns(table, ["user_id", "video_name"]).columns == ["user_id", "video_name"]
    assert cleaning.select_columns(table, exclude=["user_id", "unknown"]).columns == [c for c in table.columns if c != "user_id"]
    high = kpis.filter_threshold(table, "video_watched_percentage", 0.9).where("user_id IS NOT NULL")
    users = table.select("user_id").where("user_id IS NOT NULL").distinct().count()
    assert kpis.threshold_reach(table, [0.9]).first()[0] == pytest.approx(high.select("user_id").distinct().count() / users)
