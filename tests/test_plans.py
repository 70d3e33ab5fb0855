"""Physical plans stay JVM-side, scan once, push filters down and avoid full sorts."""

from __future__ import annotations

from playlens.plans import content, monitoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_take_ordered(spark, sf001):
    plan = _plan(content.top_videos_by_plays(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_period_filter_reaches_the_scan(spark, sf001):
    plan = _plan(monitoring.event_volume_vs_baseline(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(monitoring.recommendation_ctr(spark, sf001))
    assert "ReadSchema: struct<impression_id:bigint>" in plan
