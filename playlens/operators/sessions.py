"""Sessionisation of app activity: a new session after more than 30 idle minutes.

A plain window over each user's whole history would put a hot account (a
shared studio login holds a few percent of all events) into one task. The
work is split by (user, hour) instead:

1. within each (user, hour), each event's gap to the previous event marks
   session starts inside the hour;
2. a per-(user, hour) summary (first and last event, last start) is small; a
   window over each user's hours decides whether an hour continues the
   session before it and which session is still open;
3. each event takes the latest session start at or before it in its hour, or
   the session carried in from an earlier hour.

Sessions then aggregate by (user, session_start) with map-side partial
aggregation, so a session spanning many hours costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import columns as C


def sessionize(events: DataFrame, gap_minutes: int = 30, user: str = "user_id", time: str = "event_time"
               ) -> DataFrame:
    """Per user and session: start, end, distinct events, duration in seconds, distinct platforms."""
    return session_figures(session_spans(events, gap_minutes, user, time))


def session_figures(spans: DataFrame) -> DataFrame:
    """Sessions with their duration and number of platforms in place of the platforms' names."""
    return spans.withColumns({"duration_seconds": C.seconds_between("session_start", "session_end"),
                              "platforms": F.size("platform_names").cast("bigint")}).drop("platform_names")


def session_spans(events: DataFrame, gap_minutes: int = 30, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Per user and session: start, end, distinct events and the names of its platforms."""
    gap = gap_minutes * 60 * 1_000_000
    ev = (events.where(F.col(user).isNotNull()).dropDuplicates(["event_id"])
          .withColumn("_hour", C.hour_start(time)))
    hour_w = Window.partitionBy(user, "_hour").orderBy(time, "event_id")
    prev = F.lag(time).over(hour_w)
    ev = ev.withColumn("_break", prev.isNotNull() & (C.micros_between(prev, F.col(time)) > gap))
    hours = (ev.groupBy(user, "_hour")
             .agg(F.min(time).alias("_first"), F.max(time).alias("_last"),
                  F.max(F.when(F.col("_break"), F.col(time))).alias("_last_break")))
    user_w = Window.partitionBy(user).orderBy("_hour")
    prev_last = F.lag("_last").over(user_w)
    hours = hours.withColumn("_continues", F.coalesce(C.micros_between(prev_last, F.col("_first")) <= gap,
                                                      F.lit(False)))
    hours = hours.withColumn("_own_start", F.coalesce("_last_break", F.when(~F.col("_continues"), F.col("_first"))))
    hours = hours.withColumn("_open_start",
                             F.last("_own_start", ignorenulls=True).over(
                                 user_w.rowsBetween(Window.unboundedPreceding, 0)))
    hours = hours.withColumn("_carried_in", F.when(F.col("_continues"), F.lag("_open_start").over(user_w)))
    joined = ev.join(hours.select(user, "_hour", "_continues", "_carried_in"), [user, "_hour"])
    is_start = F.col("_break") | ((F.col(time) == F.min(time).over(Window.partitionBy(user, "_hour")))
                                  & ~F.col("_continues"))
    running = F.max(F.when(is_start, F.col(time))).over(hour_w.rowsBetween(Window.unboundedPreceding, 0))
    joined = joined.withColumn("_session_start", F.coalesce(running, F.col("_carried_in")))
    return (joined.groupBy(user, F.col("_session_start").alias("session_start"))
            .agg(F.max(time).alias("session_end"), F.count(F.lit(1)).alias("events"),
                 F.collect_set("platform").alias("platform_names")))


def merge_spans(spans: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Join the spans of a user that overlap or lie at most the gap apart; their events are distinct.

    A user has at most a few dozen spans a day, however busy, so a window over
    all spans of a user stays small.
    """
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    idle = C.micros_between(F.max("session_end").over(earlier), F.col("session_start"))
    starts = F.coalesce(idle > gap_minutes * 60 * 1_000_000, F.lit(True))
    return (spans.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(in_order.rowsBetween(
                Window.unboundedPreceding, 0)))
            .groupBy("user_id", "_session").agg(
                F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                F.sum("events").alias("events"), F.array_distinct(F.flatten(F.collect_set("platform_names"))).alias("platform_names"))
            .drop("_session"))


def session_stats_daily(sessions: DataFrame) -> DataFrame:
    """Per session day: sessions, users, mean events, mean duration, single-event sessions."""
    return (sessions.groupBy(F.to_date("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"),
                 F.avg("events").alias("mean_events"), F.avg("duration_seconds").alias("mean_duration_seconds"),
                 F.count_if(F.col("events") == 1).alias("single_event_sessions")))
