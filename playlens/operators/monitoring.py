"""Recommender-dashboard metrics: baselines, churn, drift, feed stability.

Period boundaries (first and last date, split dates) are scalars: they are
computed once with a one-row aggregate and then used as literals, so period
filters reach the Parquet scan and no per-row join against a one-row table
is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators.joins import scalar_row
from playlens.operators.quantiles import tenths
from playlens.sources.workspace import shared_dir

PCT = "video_watched_percentage"
PSI_FLOOR = 0.000001


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def engagement_vs_baseline(df: DataFrame, split_date) -> DataFrame:
    """Mean watched fraction before and from ``split_date``, and the change in points."""
    split = F.lit(_date(split_date))
    d = F.col("event_date")
    return df.agg(
        F.avg(F.when(d < split, F.col(PCT))).alias("baseline_mean_watched"),
        F.avg(F.when(d >= split, F.col(PCT))).alias("current_mean_watched"),
    ).select(split.alias("split_date"), "baseline_mean_watched", "current_mean_watched",
             ((F.col("current_mean_watched") - F.col("baseline_mean_watched")) * 100).alias("diff_points"))


def active_periods(df: DataFrame, period_days: int, user: str = "user_id"):
    """Distinct (user, period) pairs, and the index of the last complete period.

    Periods are blocks of ``period_days`` days from the least date; returns
    (pairs, first_date, last_complete_period) with pairs holding ``p``. The
    distinct (user, date) pairs, far fewer than the plays, are checkpointed
    once so that the date bounds and the periods do not recompute the plays.
    """
    shared_dir(df.sparkSession)
    days = (df.where(F.col(user).isNotNull() & F.col("event_date").isNotNull())
            .select(user, "event_date").distinct().checkpoint(eager=True))
    bounds = scalar_row(days.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")))
    if bounds is None or bounds["lo"] is None:
        return None, None, -1
    lo, hi = bounds["lo"], bounds["hi"]
    last_complete = ((hi - lo).days + 1) // period_days - 1
    p = F.floor(F.datediff("event_date", F.lit(lo)) / period_days).cast("int")
    pairs = days.select(user, p.alias("p")).distinct()
    return pairs, lo, last_complete


def churn_flags(df: DataFrame, period_days: int = 7, user: str = "user_id"):
    """Per active (user, period) whose successor is complete: churned or not."""
    pairs, lo, last_complete = active_periods(df, period_days, user)
    return None if pairs is None else _flags(pairs, lo, last_complete, period_days, user), lo


def _flags(pairs: DataFrame, lo: dt.date, last_complete: int, period_days: int, user: str) -> DataFrame:
    nxt = F.lead("p").over(Window.partitionBy(user).orderBy("p"))
    flags = (pairs.withColumn("next_p", nxt)
             .where(F.col("p") + 1 <= F.lit(last_complete))
             .withColumn("churned", F.coalesce(F.col("next_p") != F.col("p") + 1, F.lit(True))))
    return flags.withColumn("period_start", F.date_add(F.lit(lo), F.col("p") * period_days))


def _churn_empty(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    cols = ["CAST(NULL AS DATE) AS period_start", *[f"CAST(NULL AS STRING) AS {e}" for e in extra],
            "CAST(0 AS BIGINT) AS active_users", "CAST(0 AS BIGINT) AS churned_users",
            "CAST(NULL AS DOUBLE) AS churn_rate"]
    return df.sparkSession.range(0).selectExpr(*cols)


def churn_rate(df: DataFrame, period_days: int = 7, user: str = "user_id") -> DataFrame:
    """Share of each complete period's active users with no play in the next period.

    Every period whose successor is complete has a row; without active users
    its counts are 0 and its rate is null.
    """
    pairs, lo, last_complete = active_periods(df, period_days, user)
    if pairs is None:
        return _churn_empty(df)
    flags = _flags(pairs, lo, last_complete, period_days, user)
    counts = flags.groupBy("period_start").agg(F.count(F.lit(1)).alias("active_users"),
                                               F.count_if("churned").alias("churned_users"))
    periods = df.sparkSession.range(max(last_complete, 0)).select(
        F.date_add(F.lit(lo), (F.col("id") * period_days).cast("int")).alias("period_start"))
    return (periods.join(counts, "period_start", "left").na.fill(0, ["active_users", "churned_users"])
            .withColumn("churn_rate", F.try_divide(F.col("churned_users"), F.col("active_users")).cast("double")))


def churn_vs_baseline(df: DataFrame, split_date, period_days: int = 7, user: str = "user_id") -> DataFrame:
    """Churn before and from ``split_date``, pooled over periods, and the change in points.

    A period belongs to the baseline if the one after it, in which its users
    return or not, ends before the split; to the current side if it starts on
    or after it. Periods between the two are left out.
    """
    split = F.lit(_date(split_date))
    rates = churn_rate(df, period_days, user)
    before, after = F.date_add("period_start", 2 * period_days) <= split, F.col("period_start") >= split

    def pooled(side) -> Column:
        return F.try_divide(F.sum(F.when(side, F.col("churned_users"))), F.sum(F.when(side, F.col("active_users")))).cast("double")

    return rates.agg(pooled(before).alias("baseline_churn"), pooled(after).alias("current_churn")).select(
        split.alias("split_date"), "baseline_churn", "current_churn",
        ((F.col("current_churn") - F.col("baseline_churn")) * 100).alias("diff_points"))


def churn_by_attribute(df: DataFrame, attrs: DataFrame, attr: str, period_days: int = 7,
                       user: str = "user_id") -> DataFrame:
    """Churn per period and per value of a user attribute (one row per user in ``attrs``)."""
    flags, _ = churn_flags(df, period_days, user)
    if flags is None:
        return _churn_empty(df, [attr])
    return (flags.join(attrs.select(user, attr), user, "left")
            .groupBy("period_start", attr)
            .agg(F.count(F.lit(1)).alias("active_users"), F.count_if("churned").alias("churned_users"))
            .withColumn("churn_rate", F.try_divide(F.col("churned_users"), F.col("active_users")).cast("double")))


def event_volume_vs_baseline(events: DataFrame, split_date, days: int = 45) -> DataFrame:
    """Distinct events in [split - days, split) against [split, split + days), relative change."""
    split = _date(split_date)
    start, end = split - dt.timedelta(days=days), split + dt.timedelta(days=days)
    d = F.to_date("event_time")
    # The time filter is pushed into the scan; repeated event ids are merged once.
    window = events.where((F.col("event_time") >= C.ntz_literal(start))
                          & (F.col("event_time") < C.ntz_literal(end)))
    per_event = window.groupBy("event_id").agg(F.min(d).alias("d"))
    s = F.lit(split)
    return per_event.agg(F.count_if(F.col("d") < s).alias("baseline_events"),
                         F.count_if(F.col("d") >= s).alias("current_events")) \
        .select(s.alias("split_date"), "baseline_events", "current_events",
                F.try_divide(F.col("current_events") - F.col("baseline_events"),
                             F.col("baseline_events")).cast("double").alias("relative_change"))


def psi_from_counts(counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Population stability index from per-bin counts ``b`` and ``c``.

    ``counts`` has one row per (group..., bin) and is small (bins, not rows).
    Shares are floored at 1e-6; psi is null when a period is empty.
    """
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    shares = (counts.withColumn("bt", F.sum("b").over(w)).withColumn("ct", F.sum("c").over(w))
              .withColumn("bs", F.greatest(F.try_divide(F.col("b"), F.col("bt")), F.lit(PSI_FLOOR)))
              .withColumn("cs", F.greatest(F.try_divide(F.col("c"), F.col("ct")), F.lit(PSI_FLOOR))))
    term = (F.col("cs") - F.col("bs")) * F.log(F.col("cs") / F.col("bs"))
    out = shares.groupBy(*group).agg(F.max("bt").alias("baseline_rows"), F.max("ct").alias("current_rows"),
                                     F.sum(term).alias("_psi"))
    ok = (F.col("baseline_rows") > 0) & (F.col("current_rows") > 0)
    return out.withColumn("psi", F.when(ok, F.col("_psi"))).drop("_psi")


def fraction_bin(pct: str = PCT):
    """Decile of the watched fraction, clamped to 0..9; null stays null (its own bin)."""
    return F.when(F.col(pct).isNotNull(), F.least(F.greatest(F.floor(F.col(pct) * 10), F.lit(0)), F.lit(9)))


def data_drift_psi(df: DataFrame, split_date, alert: float = 0.2) -> DataFrame:
    """PSI of the watched-fraction deciles between rows before and from ``split_date``."""
    split = F.lit(_date(split_date))
    dated = df.where(F.col("event_date").isNotNull())
    counts = (dated.groupBy(fraction_bin().alias("bin"))
              .agg(F.count_if(F.col("event_date") < split).alias("b"),
                   F.count_if(F.col("event_date") >= split).alias("c")))
    psi = psi_from_counts(counts)
    empty = dated.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("baseline_rows"),
                                               F.lit(0).cast("bigint").alias("current_rows"),
                                               F.lit(None).cast("double").alias("psi"))
    # A one-row answer even for empty input: union with a zero row and keep the larger counts.
    one = psi.unionByName(empty).agg(F.max("baseline_rows").alias("baseline_rows"),
                                     F.max("current_rows").alias("current_rows"), F.max("psi").alias("psi"))
    return one.select(F.col("baseline_rows").cast("bigint"), F.col("current_rows").cast("bigint"), "psi",
                      (F.col("psi") > alert).alias("drift_alert"))


def drift_all_columns(df: DataFrame, split_date, columns: Sequence[str], alert: float = 0.2) -> DataFrame:
    """PSI per column between the periods: watched fraction in deciles, others per exact value."""
    split = F.lit(_date(split_date))
    dated = df.where(F.col("event_date").isNotNull())
    keys = []
    for c in columns:
        k = fraction_bin(c).cast("string") if c == PCT else F.col(c).cast("string")
        keys.append(F.struct(F.lit(c).alias("column_name"), k.alias("bin")))
    long = dated.select(F.col("event_date"), F.explode(F.array(*keys)).alias("k")).select("event_date", "k.*")
    counts = (long.groupBy("column_name", "bin")
              .agg(F.count_if(F.col("event_date") < split).alias("b"),
                   F.count_if(F.col("event_date") >= split).alias("c")))
    # Every column gets its row, also when there are no plays.
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    psi = names.join(psi_from_counts(counts, ["column_name"]), "column_name", "left")
    return psi.select("column_name", "psi", (F.col("psi") > alert).alias("drift_alert"))


def learned_bin(column: str, edges: Sequence[float]) -> Column:
    """The number of ``edges`` below a value; -1 for null."""
    below = F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]).cast("array<double>"), lambda e: e < F.col(column)))
    return F.when(F.col(column).isNotNull(), below).otherwise(F.lit(-1))


def drift_profile(baseline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and bin: ``edges``, the least values that a tenth, two tenths, ... don't exceed, and baseline rows.

    Bins fit each column's own scale. Every bin has a row, also an empty one; -1 holds the nulls.
    """
    edges = tenths(baseline, columns)
    bins = F.array(*[F.struct(F.lit(c).alias("column_name"), learned_bin(c, edges[c]).alias("bin")) for c in columns])
    counts = baseline.select(F.inline(bins)).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("b"))
    names = baseline.sparkSession.createDataFrame(
        [(c, edges[c], b) for c in columns for b in range(-1, len(edges[c]) + 1)], "column_name string, edges array<double>, bin int")
    return names.join(counts, ["column_name", "bin"], "left").na.fill(0, ["b"])


def weekly_drift(current: DataFrame, profile: DataFrame, start, alert: float = 0.2) -> DataFrame:
    """PSI of every column and block of seven days from ``start`` against a stored ``drift_profile``."""
    # ten edges at most for each column
    edges = {r.column_name: r.edges for r in profile.select("column_name", "edges").distinct().collect()}
    week = F.date_add(F.lit(_date(start)), (F.floor(F.datediff("event_date", F.lit(_date(start))) / 7) * 7).cast("int"))
    bins = F.array(*[F.struct(F.lit(c).alias("column_name"), learned_bin(c, edges[c]).alias("bin")) for c in edges])
    dated = current.where(F.col("event_date") >= F.lit(_date(start)))
    counts = dated.select(week.alias("week_start"), F.inline(bins)).groupBy("week_start", "column_name", "bin").agg(
        F.count(F.lit(1)).alias("c"))
    cells = counts.select("week_start", "column_name").distinct().join(profile.select("column_name", "bin", "b"), "column_name")
    whole = cells.join(counts, ["week_start", "column_name", "bin"], "left").na.fill(0, ["c"])
    psi = psi_from_counts(whole, ["week_start", "column_name"])
    return psi.select("week_start", "column_name", F.col("current_rows").alias("rows"), "psi", (F.col("psi") > alert).alias("drift_alert"))


def event_feed_anomalies(events: DataFrame, first_date, last_date, width: float = 5) -> DataFrame:
    """Days on which an event's count is far from what is normal for its weekday.

    Normal is the median over the period's days with the same weekday, and far
    is more than ``width`` times the median distance from it, which counts as 1
    at least. Medians stay where they are when a few days are wrong. Every day
    of the period has a row for every event name seen in it.
    """
    first, last = _date(first_date), _date(last_date)
    window = events.where((F.col("event_time") >= C.ntz_literal(first)) & (F.col("event_time") < C.ntz_literal(last + dt.timedelta(days=1))))
    per_event = window.groupBy("event_id").agg(F.min(C.normalize_event_name("event_name")).alias("event_name"),
                                               F.min(F.to_date("event_time")).alias("event_date"))
    counts = per_event.groupBy("event_date", "event_name").agg(F.count(F.lit(1)).alias("events"))
    # from here on there is one row for each day and name
    cells = counts.select("event_name").distinct().select(
        "event_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("event_date"))
    daily = cells.join(counts, ["event_date", "event_name"], "left").select(
        "event_date", "event_name", F.coalesce("events", F.lit(0)).alias("events"))
    alike = Window.partitionBy("event_name", F.weekday("event_date"))
    known = daily.withColumn("expected", F.median("events").over(alike)).withColumn(
        "deviation", F.greatest(F.median(F.abs(F.col("events") - F.col("expected"))).over(alike), F.lit(1.0)))
    reach = F.lit(float(width)) * F.col("deviation")
    status = F.when(F.col("events") < F.col("expected") - reach, "gap").when(
        F.col("events") > F.col("expected") + reach, "spike").otherwise("normal")
    return known.select("event_date", "event_name", "events", "expected", "deviation", status.alias("status"))


def time_to_churn(plays: DataFrame, idle_days: int = 7) -> DataFrame:
    """Kaplan-Meier curve of the days from a member's first play to the last one before ``idle_days`` idle days.

    Members without such a pause before the data end haven't churned yet: they
    count as at risk up to their last play (``censored``) and not beyond.
    """
    days = plays.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()).select("user_id", "event_date").distinct()
    end = scalar_row(plays.where(F.col("user_id").isNotNull()).agg(F.max("event_date").alias("d")))["d"]
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    idle = F.datediff(F.coalesce(following, F.date_add(F.lit(end).cast("date"), 1)), "event_date") > idle_days
    lives = days.withColumn("left", F.when(idle, F.col("event_date"))).groupBy("user_id").agg(
        F.min("event_date").alias("start"), F.min("left").alias("left"), F.max("event_date").alias("last"))
    duration = F.datediff(F.coalesce("left", "last"), "start").alias("duration_days")
    ends = lives.groupBy(duration).agg(F.count("left").alias("churned"), F.count_if(F.col("left").isNull()).alias("censored"))
    # at most one row for each day of the data
    longer, shorter = Window.orderBy(F.desc("duration_days")), Window.orderBy("duration_days")
    risk = ends.withColumn("at_risk", F.sum(F.col("churned") + F.col("censored")).over(longer))
    stay = 1 - F.col("churned") / F.col("at_risk")
    # everybody left at a duration with share 0, and the curve stays there
    curve = F.when(F.min(stay).over(shorter) == 0, F.lit(0.0)).otherwise(F.exp(F.sum(F.when(stay > 0, F.log(stay))).over(shorter)))
    return risk.select("duration_days", "at_risk", "churned", "censored", curve.alias("survival"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """App events once per event_id (repeats are identical copies), names normalised, dated."""
    return (events.dropDuplicates(["event_id"])
            .withColumn("event_name", C.normalize_event_name("event_name"))
            .withColumn("event_date", F.to_date("event_time")))


def daily_event_consistency(events: DataFrame, days: int = 7) -> DataFrame:
    """Events per day and name over the last ``days`` days of the feed, 0 for empty cells."""
    last = scalar_row(events.agg(F.max(F.to_date("event_time")).alias("d")))["d"]
    if last is None:
        return events.sparkSession.range(0).selectExpr(
            "CAST(NULL AS DATE) AS event_date", "CAST(NULL AS STRING) AS event_name", "CAST(0 AS BIGINT) AS events")
    first = last - dt.timedelta(days=days - 1)
    recent = events.where(F.col("event_time") >= C.ntz_literal(first))
    per_event = (recent.groupBy("event_id")
                 .agg(F.min(C.normalize_event_name("event_name")).alias("event_name"),
                      F.min(F.to_date("event_time")).alias("event_date")))
    counts = per_event.groupBy("event_date", "event_name").agg(F.count(F.lit(1)).alias("events"))
    # Every (day, name) cell: a few names times the days of the window.
    cells = (counts.select("event_name").distinct()
             .select("event_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("event_date")))
    return (cells.join(counts, ["event_date", "event_name"], "left")
            .select("event_date", "event_name", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))


def engagement_distribution_shift(df: DataFrame, split_date) -> DataFrame:
    """Plays and shares per consumption band before and from ``split_date``."""
    split = F.lit(_date(split_date))
    dated = df.where(F.col("event_date").isNotNull())
    counts = (dated.groupBy(C.engagement_band_order(PCT).alias("band_order"))
              .agg(F.count_if(F.col("event_date") < split).alias("baseline_plays"),
                   F.count_if(F.col("event_date") >= split).alias("current_plays")))
    spine = df.sparkSession.createDataFrame(list(enumerate(C.ENGAGEMENT_BANDS, start=1)),
                                            "band_order int, band string")
    # Both sides hold at most five rows.
    joined = spine.join(F.broadcast(counts.where(F.col("band_order").isNotNull())), "band_order", "left")
    w = Window.partitionBy()
    bp = F.coalesce("baseline_plays", F.lit(0)).cast("bigint")
    cp = F.coalesce("current_plays", F.lit(0)).cast("bigint")
    return (joined.select("band", "band_order", bp.alias("baseline_plays"), cp.alias("current_plays"))
            .withColumn("baseline_share", F.try_divide(F.col("baseline_plays"),
                                                       F.sum("baseline_plays").over(w)).cast("double"))
            .withColumn("current_share", F.try_divide(F.col("current_plays"),
                                                      F.sum("current_plays").over(w)).cast("double"))
            .withColumn("share_change", F.col("current_share") - F.col("baseline_share")))


def funnel_open_to_watch(events: DataFrame) -> DataFrame:
    """Per day: users who opened the app, then started, then watched a video, in that order."""
    ev = dedupe_events(events.where(F.col("user_id").isNotNull()))
    keys = ["user_id", "event_date"]
    opened = (ev.where(F.col("event_name") == "APP_OPEN")
              .groupBy(*keys).agg(F.min("event_time").alias("t_open")))
    started = (ev.where(F.col("event_name") == "VIDEO_STARTED").join(opened, keys)
               .where(F.col("event_time") >= F.col("t_open"))
               .groupBy(*keys).agg(F.min("event_time").alias("t_start")))
    watched = (ev.where(F.col("event_name") == "VIDEO_WATCHED").join(started, keys)
               .where(F.col("event_time") >= F.col("t_start"))
               .select(*keys).distinct().withColumn("w", F.lit(1)))
    per_user = (opened.join(started, keys, "left").join(watched, keys, "left"))
    return (per_user.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("opened"), F.count("t_start").alias("started"),
                 F.count("w").alias("watched")))
