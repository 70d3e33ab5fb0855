"""Streaming jobs: incremental loads and continuously maintained aggregates.

Every job takes a streaming DataFrame (see ``sources.read_stream``), an
output folder and a checkpoint folder, and returns the started
``StreamingQuery``. Progress and operator state live in the checkpoint, so a
stopped job restarted with the same folders resumes where it stopped. Each
job has a ``read_*`` companion that returns the current result.

The sinks are idempotent (see ``sinks``), so the micro-batch Spark replays
after a failure changes nothing. Results do not depend on batch sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.functions import columns as C
from playlens.operators.sessions import merge_spans, session_figures, session_spans, sessionize
from playlens.operators.temporal import PCT
from playlens.sources import play_export
from playlens.sources.schemas import APP_EVENTS
from playlens.streaming.sinks import UpdateLog, append_new_keys, read_if_exists, read_or_empty
from playlens.streaming.sources import with_event_time

LATE_LIMIT = "48 hours"
CLICK_WINDOW_MINUTES = 30


def _start(df: DataFrame, checkpoint: str, batch_fn, output_mode: str = "append", available_now: bool = True,
           name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------- play table

def play_loader(table: str, quarantine: str, stats_log: UpdateLog | None = None):
    """foreachBatch function: normalise, quarantine, keep first deliveries, append new event ids.

    With ``stats_log`` the daily figures of every date touched by the batch
    are recomputed from the play table (reading only those date partitions)
    and recorded in the log.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        bad = play_export.quarantined_plays(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        stored_bad = read_if_exists(spark, quarantine)
        if stored_bad is not None:
            bad = bad.join(stored_bad.where(F.col("batch_id") == batch_id)
                           .select("event_id", "received_at"), ["event_id", "received_at"], "left_anti")
        bad.write.mode("append").parquet(quarantine)
        typed = play_export.first_delivery(
            play_export.normalize_plays(batch).where(~F.col("_malformed")).drop("_malformed")).persist()
        # a play can be sent again with a corrected date
        append_new_keys(typed, table, "event_id", partition_by="event_date", repeats_move=True)
        if stats_log is not None:
            dates = [r[0] for r in typed.select("event_date").where(F.col("event_date").isNotNull())
                     .distinct().collect()]
            if dates:
                plays = spark.read.parquet(table).where(F.col("event_date").isin(dates))
                stats = (plays.groupBy("event_date")
                         .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"),
                              F.avg(PCT).alias("avg_watched")))
                stats_log.write(stats, batch_id)
        typed.unpersist()
        batch.unpersist()

    return load


def incremental_play_load(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the typed play table current from the raw export stream, exactly once."""
    return _start(stream, checkpoint, play_loader(table, quarantine), available_now=available_now)


def read_play_table(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, table, play_export.PLAY_TABLE).select(*play_export.PLAY_COLUMNS)


def play_daily_stats(stream: DataFrame, table: str, quarantine: str, stats: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Daily plays, users and mean watched fraction, maintained while loading the play table."""
    log = UpdateLog(stats, ["event_date"])
    return _start(stream, checkpoint, play_loader(table, quarantine, log), available_now=available_now)


def read_play_daily_stats(spark: SparkSession, stats: str) -> DataFrame:
    log = UpdateLog(stats, ["event_date"]).read(spark)
    schema = "event_date date, plays bigint, users bigint, avg_watched double"
    return spark.createDataFrame([], schema) if log is None else log.select("event_date", "plays", "users", "avg_watched")


# ---------------------------------------------------------------- app events

def app_event_loader(table: str, hours_log: UpdateLog | None = None):
    """foreachBatch function: append events whose id is new to the event table.

    With ``hours_log`` the users of every hour touched by the batch are
    recomputed from the dates it touches and recorded in the log.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.dropDuplicates(["event_id"])
                .withColumn("event_name", C.normalize_event_name("event_name"))
                .withColumn("event_date", F.to_date("event_time"))
                .select("event_id", "event_name", "event_date", "user_id", "event_time", "received_at",
                        "platform", "video_name", "properties")).persist()
        append_new_keys(rows, table, "event_id", partition_by="event_date")
        if hours_log is not None:
            of_users = rows.where(F.col("user_id").isNotNull())
            dates = [r[0] for r in of_users.select("event_date").distinct().collect()]
            touched = of_users.select(C.hour_start("event_time").alias("hour_start")).distinct()
            stored = read_app_events(batch.sparkSession, table).where(F.col("event_date").isin(dates))
            hours_log.write(hourly_users(stored).join(touched, "hour_start", "left_semi"), batch_id)
        rows.unpersist()

    return load


def app_event_ingest(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load the analytics feed into the event table (one row per event id, partitioned by date)."""
    return _start(stream, checkpoint, app_event_loader(table), available_now=available_now)


def read_app_events(spark: SparkSession, table: str) -> DataFrame:
    schema = ("event_id bigint, event_name string, event_date date, user_id bigint, event_time timestamp_ntz, "
              "received_at timestamp_ntz, platform string, video_name string, properties string")
    return read_or_empty(spark, table, schema).select("event_id", "event_name", "event_date", "user_id", "event_time",
                                                      "received_at", "platform", "video_name", "properties")


# An event day can be counted in parts, by the day on which its events were seen.
DAILY_COUNT_KEYS = ["seen_from", "event_date", "event_name"]


def daily_event_counts(stream: DataFrame, counts: str, too_late: str, checkpoint: str,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Distinct events per (day, name); events received over 48 hours late go to a side table.

    State is bounded by a watermark of 48 hours: duplicate ids are remembered
    and counts kept only while new on-time events can still reach them. Its
    clock is the earlier of an event's own time and its arrival, so a device
    whose clock is ahead doesn't make other events look late.
    """
    ev = with_event_time(stream.withColumn("seen", F.least("event_time", "received_at")), "seen")
    late = F.col("received_at") > F.timestamp_add("HOUR", F.lit(48), F.col("event_time"))
    side = ev.where(late).drop("seen", "seen_ts")
    q_side = (side.writeStream.format("parquet").option("path", too_late)
              .option("checkpointLocation", f"{checkpoint}/too_late"))
    q_side = q_side.trigger(availableNow=True) if available_now else q_side.trigger(processingTime="1 minute")
    log = UpdateLog(counts, DAILY_COUNT_KEYS)
    agg = (ev.where(~late)
           .withWatermark("seen_ts", LATE_LIMIT)
           .dropDuplicatesWithinWatermark(["event_id"])
           .withColumn("event_name", C.normalize_event_name("event_name"))
           .groupBy(F.window("seen_ts", "1 day").alias("w"), F.to_date("event_time").alias("event_date"),
                    "event_name")
           .agg(F.count(F.lit(1)).alias("events"))
           .select(F.col("w.start").alias("seen_from"), "event_date", "event_name", "events"))
    return [q_side.start(), _start(agg, f"{checkpoint}/counts", log.write, "update", available_now)]


def read_daily_event_counts(spark: SparkSession, counts: str) -> DataFrame:
    log = UpdateLog(counts, DAILY_COUNT_KEYS).read(spark)
    return log.groupBy("event_date", "event_name").agg(F.sum("events").alias("events"))


def hourly_users(events: DataFrame) -> DataFrame:
    """Distinct users and events per device-time hour of stored events."""
    known = events.where(F.col("user_id").isNotNull())
    return known.groupBy(C.hour_start("event_time").alias("hour_start")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events"))


def hourly_active_users(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the events and, with every batch, the new figures of the hours it touches.

    No event is dropped for being late, and no event id stays in streaming
    state: a late event rereads its own date only.
    """
    log = UpdateLog(f"{out}/hours", ["hour_start"])
    return _start(stream, checkpoint, app_event_loader(f"{out}/events", log), available_now=available_now)


def read_hourly_active_users(spark: SparkSession, out: str) -> DataFrame:
    log = UpdateLog(f"{out}/hours", ["hour_start"]).read(spark)
    schema = "hour_start timestamp_ntz, active_users bigint, events bigint"
    return spark.createDataFrame([], schema) if log is None else log.select("hour_start", "active_users", "events")


def error_rate_by_platform(stream: DataFrame, events: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the clean event table that the error rates are read from; late events count in their own hour."""
    return app_event_ingest(stream, events, checkpoint, available_now)


def read_error_rate_by_platform(spark: SparkSession, events: str) -> DataFrame:
    """Events and ERROR events per hour and platform of the stored events."""
    return (read_app_events(spark, events).groupBy(C.hour_start("event_time").alias("hour_start"), "platform")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_name") == "ERROR").alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("events")))


def click_rate_loader(out: str):
    """foreachBatch function: store impressions and clicks, then redo the hours that the batch touches.

    A click can only change the hour in which it happens and the one half an
    hour before, so the join reads the impressions of those hours and the
    clicks up to ``CLICK_WINDOW_MINUTES`` after them. Rows may arrive in any
    order and however late; none is dropped.
    """
    window = F.expr(f"INTERVAL {CLICK_WINDOW_MINUTES} MINUTES")
    log = UpdateLog(f"{out}/hours", ["hour_start"])

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        shown = batch.where(F.col("served_at").isNotNull()).dropDuplicates(["impression_id"])
        clicks = batch.where(F.col("clicked_at").isNotNull()).dropDuplicates(["click_id"])
        append_new_keys(shown.select("impression_id", "served_at", F.to_date("served_at").alias("served_date")),
                        f"{out}/impressions", "impression_id", partition_by="served_date")
        append_new_keys(clicks.select("click_id", "impression_id", "clicked_at", F.to_date("clicked_at").alias("clicked_date")),
                        f"{out}/clicks", "click_id", partition_by="clicked_date")

        times = F.array_compact(F.array("served_at", "clicked_at", F.col("clicked_at") - window))
        touched = batch.select(F.explode(times).alias("at")).select(C.hour_start("at").alias("hour_start")).distinct().persist()
        dates = [r[0] for r in touched.select(F.to_date("hour_start")).distinct().collect()]
        click_dates = {date + dt.timedelta(days=d) for date in dates for d in (0, 1)}
        stored = (read_or_empty(spark, f"{out}/impressions", "impression_id bigint, served_at timestamp_ntz, served_date date")
                  .where(F.col("served_date").isin(dates)).withColumn("hour_start", C.hour_start("served_at"))
                  .join(touched, "hour_start", "left_semi"))
        answers = (read_or_empty(spark, f"{out}/clicks", "click_id bigint, impression_id bigint, clicked_at timestamp_ntz, clicked_date date")
                   .where(F.col("clicked_date").isin(list(click_dates))).select("impression_id", "clicked_at"))
        clicked = (stored.join(answers, "impression_id")
                   .where(F.col("clicked_at").between(F.col("served_at"), F.col("served_at") + window))
                   .select("impression_id", F.lit(1).alias("clicked")).distinct())
        log.write(stored.join(clicked, "impression_id", "left").groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("impressions"), F.count("clicked").alias("clicked")), batch_id)
        touched.unpersist()
        batch.unpersist()

    return load


def ctr_by_hour(impressions: DataFrame, clicks: DataFrame, out: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Impressions per serving hour, and those clicked within 30 minutes of serving, from both streams."""
    both = impressions.select("impression_id", "served_at").unionByName(
        clicks.select("impression_id", "click_id", "clicked_at"), allowMissingColumns=True)
    return _start(both, checkpoint, click_rate_loader(out), available_now=available_now)


def read_ctr_by_hour(spark: SparkSession, out: str) -> DataFrame:
    log = UpdateLog(f"{out}/hours", ["hour_start"]).read(spark)
    if log is None:
        log = spark.createDataFrame([], "hour_start timestamp_ntz, impressions bigint, clicked bigint")
    return log.select("hour_start", "impressions", "clicked", (F.col("clicked") / F.col("impressions")).alias("ctr"))


# ---------------------------------------------------------------- sessions

SESSION_KEYS = ["user_id", "session_start"]


def _latest_sessions(log: DataFrame) -> DataFrame:
    """The last recorded state of every session that still exists."""
    state = F.struct("session_end", "events", "platform_names", "deleted")
    latest = log.groupBy(*SESSION_KEYS).agg(F.max_by(state, "_batch").alias("s"))
    return latest.select(*SESSION_KEYS, "s.*").where(~F.col("deleted")).drop("deleted")


def session_maintainer(event_ids: str, log_path: str, gap_minutes: int = 30):
    """foreachBatch function keeping the session table current as events arrive.

    The new events of a batch form sessions of their own, which then join the
    stored sessions within ``gap_minutes`` of them: a late event can extend a
    session, reopen a closed one or merge two. Earlier events are not read
    again. Joined sessions are recorded as upserts and those that no longer
    exist as tombstones, under every date they touch, so a batch reads only the
    dates its own events touch.

    A replayed batch finds what the first attempt found (ids and sessions of
    earlier batches only) and so records the same rows again.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def dates(start: Column | str, end: Column | str) -> Column:
        return F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("date")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = (batch.where(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
                  .select("event_id", "user_id", "event_time", "platform", F.to_date("event_time").alias("event_date")))
        stored_ids = read_if_exists(spark, event_ids)
        if stored_ids is not None:
            days = [r[0] for r in events.select("event_date").distinct().collect()]
            known = stored_ids.where(F.col("event_date").isin(days) & (F.col("_batch") < batch_id))
            events = events.join(known.select("event_id"), "event_id", "left_anti")
        events = events.persist()
        new = session_spans(events, gap_minutes).persist()
        around = new.select("user_id", (F.col("session_start") - gap).alias("lo"), (F.col("session_end") + gap).alias("hi"))
        around = around.select("*", dates("lo", "hi"))
        days = [r[0] for r in around.select("date").distinct().collect()]
        log = read_if_exists(spark, log_path)
        rows = new.withColumn("deleted", F.lit(False))
        if log is not None:
            stored = _latest_sessions(log.where(F.col("date").isin(days) & (F.col("_batch") < batch_id)))
            near = (stored.select(*SESSION_KEYS, "session_end", dates("session_start", "session_end"))
                    .join(around, ["user_id", "date"])
                    .where((F.col("session_end") >= F.col("lo")) & (F.col("session_start") <= F.col("hi"))))
            touched = stored.join(near, SESSION_KEYS, "left_semi").persist()
            merged = merge_spans(new.unionByName(touched), gap_minutes).persist()
            gone = touched.join(merged, SESSION_KEYS, "left_anti")
            rows = merged.withColumn("deleted", F.lit(False)).unionByName(gone.withColumn("deleted", F.lit(True)))
        number = F.lit(batch_id).cast("bigint").alias("_batch")
        (rows.select("*", number, dates("session_start", "session_end"))
         .hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(log_path))
        append_new_keys(events.select("event_id", "event_date", number), event_ids, "event_id", partition_by="event_date")
        if log is not None:
            merged.unpersist()
            touched.unpersist()
        new.unpersist()
        events.unpersist()

    return run


def sessionize_stream(stream: DataFrame, event_ids: str, sessions: str, checkpoint: str,
                      available_now: bool = True, gap_minutes: int = 30) -> StreamingQuery:
    """Maintain the session table from the analytics stream (late events merge sessions)."""
    return _start(stream, checkpoint, session_maintainer(event_ids, sessions, gap_minutes),
                  available_now=available_now)


def read_sessions(spark: SparkSession, sessions: str) -> DataFrame:
    log = read_if_exists(spark, sessions)
    if log is None:
        return sessionize(spark.createDataFrame([], APP_EVENTS))
    found = session_figures(_latest_sessions(log.where(F.col("date") == F.to_date("session_start"))))
    return found.select("user_id", "session_start", "session_end", "events", "duration_seconds", "platforms")
