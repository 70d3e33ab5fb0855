"""Member profiles from a start table and a change feed.

Rules of the feed: repeated change ids count once; each user's changes apply
in (changed_at, change_id) order whatever the arrival order; a change not
later than the user's ``updated_at`` in the start table is stale and
ignored; an upsert replaces the profile (inserting the user, with
``signup_date`` the change's date, when absent); a delete removes the user.

Because an upsert replaces every profile field, the final state of a user
needs only: the last applicable change, the last delete and the first
upsert after it. Those are per-user aggregates, so the merge is one
shuffle by ``user_id`` and never replays changes one by one. The same
per-user rule also gives the profile *as of* any instant, which drives the
point-in-time join of plays to profiles.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators.joins import broadcast_if_small
from playlens.sources.workspace import materialize
from playlens.streaming.sinks import read_if_exists

PROFILE = ["country", "age", "gender_identity", "class_per_week_goal", "plan"]
MEMBER_COLUMNS = ["user_id", "signup_date", *PROFILE, "updated_at"]


def applicable_changes(members: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Changes counted once, up to ``as_of``, later than the user's start-table update."""
    ch = changes.dropDuplicates(["change_id"]).withColumn("class_per_week_goal",
                                                         C.null_if_nan("class_per_week_goal"))
    if as_of is not None:
        ch = ch.where(F.col("changed_at") <= C.ntz_literal(as_of))
    start = members.select("user_id", F.col("updated_at").alias("_base_at"))
    return (ch.join(start, "user_id", "left")
            .where(F.col("_base_at").isNull() | (F.col("changed_at") > F.col("_base_at")))
            .drop("_base_at"))


def merge_changes(members: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Member table after applying the change feed (up to ``as_of`` when given)."""
    ch = applicable_changes(members, changes, as_of)
    key = F.struct("changed_at", "change_id")
    is_del = F.col("op") == "delete"
    w = Window.partitionBy("user_id")
    ch = ch.withColumn("_k", key).withColumn("_last_del", F.max(F.when(is_del, F.col("_k"))).over(w))
    after_del = (F.col("op") == "upsert") & (F.col("_last_del").isNull() | (F.col("_k") > F.col("_last_del")))
    last = F.max_by(F.struct("op", "changed_at", *PROFILE), F.col("_k"))
    per_user = ch.groupBy("user_id").agg(
        last.alias("_last"),
        F.max(F.col("_last_del").isNotNull()).alias("_had_delete"),
        F.min(F.when(after_del, F.col("changed_at"))).alias("_recreated_at"))
    base = members.select(*MEMBER_COLUMNS).withColumn("_in_start", F.lit(True))
    merged = base.join(per_user, "user_id", "full")
    changed = F.col("_last").isNotNull()
    signup = (F.when(~changed, F.col("signup_date"))
              .when(F.col("_had_delete") | F.col("_in_start").isNull(), F.to_date("_recreated_at"))
              .otherwise(F.col("signup_date")))
    out = merged.where(~changed | (F.col("_last.op") == "upsert")).select(
        "user_id", signup.alias("signup_date"),
        *[F.when(changed, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in PROFILE],
        F.when(changed, F.col("_last.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    return out


def profile_timeline(members: DataFrame, changes: DataFrame, fields: list[str]) -> DataFrame:
    """Per user, intervals [valid_from, valid_to) with the profile in force (null when absent).

    The start-table row holds from the beginning of time (valid_from null)
    until the first applicable change; each later state starts at its
    changed_at, with the last change of a second winning within that second.
    """
    ch = applicable_changes(members, changes)
    per_second = (ch.groupBy("user_id", "changed_at")
                  .agg(F.max_by(F.struct("op", *fields), F.col("change_id")).alias("s")))
    states = per_second.select(
        "user_id", F.col("changed_at").alias("valid_from"), (F.col("s.op") == "upsert").alias("present"),
        *[F.when(F.col("s.op") == "upsert", F.col(f"s.{f}")).alias(f) for f in fields])
    base = members.select("user_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                          F.lit(True).alias("present"), *fields)
    tl = base.unionByName(states)
    w = Window.partitionBy("user_id").orderBy(F.col("valid_from").asc_nulls_first())
    return tl.withColumn("valid_to", F.lead("valid_from").over(w))


def enrich_as_of(plays: DataFrame, members: DataFrame, changes: DataFrame) -> DataFrame:
    """Each play with the member's plan, age and goal as they stood at the play's instant.

    The timeline is small next to the plays; it is broadcast when its size
    check allows, so the plays are not shuffled and the hot studio account
    needs no special handling. Otherwise the equi-join on user_id shuffles
    and adaptive skew-join splitting breaks up hot users.
    """
    goals = members.withColumn("class_per_week_goal", C.null_if_nan("class_per_week_goal"))
    tl = profile_timeline(goals, changes, ["plan", "age", "class_per_week_goal"])
    tl = broadcast_if_small(tl.select(F.col("user_id").alias("_u"), "valid_from", "valid_to", "present",
                                      F.col("plan").alias("_plan"), F.col("age").alias("_age"),
                                      F.col("class_per_week_goal").alias("_goal")))
    p = plays.withColumn("_at", F.when(F.col("event_date").isNotNull(),
                                       C.event_instant("event_date", "event_hour")))
    cond = ((p.user_id == tl._u) & p._at.isNotNull()
            & (tl.valid_from.isNull() | (tl.valid_from <= p._at))
            & (tl.valid_to.isNull() | (p._at < tl.valid_to)))
    return p.join(tl, cond, "left").select(
        "event_id", "event_date", "event_hour", "user_id", "video_name", "video_watched_percentage",
        F.col("_plan").alias("plan"), F.col("_age").alias("member_age"), F.col("_goal").alias("member_goal"))


class MemberTable:
    """A member table kept current from change-feed batches, exactly once.

    Layout under ``path``: ``versions/<attempt>/members`` (one full copy
    per version), ``versions/<attempt>/changes`` (the changes that version
    added) and ``commits`` (one row per committed version naming its folder).
    A version counts only once its commit row exists, so a run that stops
    midway leaves an unused folder and is simply repeated in a new one. A
    batch first drops the change ids already applied, so re-delivered or
    replayed changes have no effect; the users it touches are then
    recomputed from the start table and all of their applied changes, which
    makes the result independent of how the feed was split into batches and
    of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str, start: DataFrame):
        self.spark, self.path, self.start = spark, path.rstrip("/"), start

    def _latest(self):
        commits = read_if_exists(self.spark, f"{self.path}/commits")
        return None if commits is None else commits.orderBy(F.col("version").desc()).first()

    def current_version(self) -> int:
        latest = self._latest()
        return 0 if latest is None else int(latest["version"])

    def members(self) -> DataFrame:
        latest = self._latest()
        if latest is None:
            return self.start.select(*MEMBER_COLUMNS)
        return self.spark.read.parquet(f"{latest['folder']}/members").select(*MEMBER_COLUMNS)

    def applied(self) -> DataFrame | None:
        """Every change applied so far: those of all committed versions."""
        commits = read_if_exists(self.spark, f"{self.path}/commits")
        if commits is None:
            return None
        return self.spark.read.parquet(*[f"{r['folder']}/changes" for r in commits.select("folder").collect()])

    def apply(self, batch: DataFrame) -> int:
        """Apply one batch of changes; returns the number of new change ids applied."""
        v = self.current_version()
        current = self.members()
        applied = self.applied()
        fresh = batch.dropDuplicates(["change_id"])
        if applied is not None:
            fresh = fresh.join(applied.select("change_id"), "change_id", "left_anti")
        out = f"{self.path}/versions/{uuid.uuid4().hex}"
        fresh = materialize(fresh, f"{out}/changes")
        n = fresh.count()
        if n == 0:
            return 0
        log = fresh if applied is None else applied.unionByName(fresh)
        touched = fresh.select("user_id").distinct()
        start_touched = self.start.join(touched, "user_id", "left_semi")
        redone = merge_changes(start_touched, log.join(touched, "user_id", "left_semi"))
        kept = current.join(touched, "user_id", "left_anti")
        kept.unionByName(redone.select(*MEMBER_COLUMNS)).write.mode("errorifexists").parquet(f"{out}/members")
        self.spark.createDataFrame([(v + 1, out, n)], "version int, folder string, changes bigint") \
            .write.mode("append").parquet(f"{self.path}/commits")
        return n
