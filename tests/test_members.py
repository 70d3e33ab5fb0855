"""Member change feed: the merge equals a sequential replay, whatever the batches."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from playlens.operators import members as M
from playlens.plans import members as P
from playlens.sources.tables import read_table

FIELDS = ["country", "age", "gender_identity", "class_per_week_goal", "plan"]


def replay(members: pd.DataFrame, changes: pd.DataFrame, as_of=None) -> dict:
    """Apply the feed one change at a time, the slow and obvious way."""
    state = {r.user_id: {**r._asdict()} for r in members.itertuples(index=False)}
    base_at = {r.user_id: r.updated_at for r in members.itertuples(index=False)}
    ch = changes.drop_duplicates("change_id").sort_values(["changed_at", "change_id"])
    for c in ch.itertuples(index=False):
        if as_of is not None and c.changed_at > as_of:
            continue
        if c.user_id in base_at and c.changed_at <= base_at[c.user_id]:
            continue
        if c.op == "delete":
            state.pop(c.user_id, None)
        else:
            row = state.get(c.user_id)
            signup = row["signup_date"] if row else c.changed_at.date()
            state[c.user_id] = {"user_id": c.user_id, "signup_date": signup,
                                **{f: getattr(c, f) for f in FIELDS}, "updated_at": c.changed_at}
    return state


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _as_dict(pdf: pd.DataFrame) -> dict:
    out = {}
    for r in pdf.astype(object).itertuples(index=False):
        d = {k: _norm(v) for k, v in r._asdict().items()}
        if hasattr(d["signup_date"], "date") and not isinstance(d["signup_date"], type(pd.Timestamp(0).date())):
            d["signup_date"] = d["signup_date"].date()
        out[d["user_id"]] = d
    return out


def _check(spark_rows: dict, expected: dict):
    assert set(spark_rows) == set(expected)
    for uid, row in expected.items():
        got = spark_rows[uid]
        for k, v in row.items():
            assert _norm(got[k]) == _norm(v), (uid, k, got[k], v)


def test_merge_equals_replay(spark, sf001):
    mem = read_table(spark, sf001, "members")
    upd = read_table(spark, sf001, "member_updates")
    expected = replay(mem.toPandas(), upd.toPandas())
    got = _as_dict(M.merge_changes(mem, upd).toPandas())
    _check(got, expected)


def test_snapshot_equals_replay(spark, sf001):
    mem = read_table(spark, sf001, "members")
    upd = read_table(spark, sf001, "member_updates")
    as_of = pd.Timestamp("2024-04-15 00:00:00")
    expected = replay(mem.toPandas(), upd.toPandas(), as_of)
    got = _as_dict(P.member_snapshot_as_of(spark, sf001).toPandas())
    _check(got, expected)


def test_batches_and_replays_do_not_change_the_table(spark, sf001):
    mem = read_table(spark, sf001, "members")
    upd = read_table(spark, sf001, "member_updates")
    table = M.MemberTable(spark, tempfile.mkdtemp(prefix="members-"), mem)
    # Batches in reverse time order, then the whole feed again.
    for k in (2, 1, 0):
        table.apply(upd.where(F.pmod(F.xxhash64("change_id"), F.lit(3)) == k))
    assert table.apply(upd) == 0
    got = _as_dict(table.members().toPandas())
    _check(got, replay(mem.toPandas(), upd.toPandas()))
    assert table.current_version() == 3


def test_enriched_plays_use_profile_at_play_time(spark, sf001):
    df = P.plays_enriched_with_members(spark, sf001)
    assert df.count() == df.select("event_id").distinct().count()
    mem = read_table(spark, sf001, "members").toPandas()
    upd = read_table(spark, sf001, "member_updates").toPandas()
    sample = df.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()).orderBy("event_id").limit(40)
    for r in sample.collect():
        at = pd.Timestamp(r.event_date) + pd.Timedelta(hours=r.event_hour or 0)
        prof = replay(mem, upd, at).get(r.user_id)
        want = None if prof is None else _norm(prof["plan"])
        assert r.plan == want, (r.event_id, r.plan, want)
    assert os.path.exists(sf001)


def test_a_stopped_run_leaves_no_trace(spark, sf001):
    mem = read_table(spark, sf001, "members")
    upd = read_table(spark, sf001, "member_updates")
    folder = tempfile.mkdtemp(prefix="members-")
    table = M.MemberTable(spark, folder, mem)
    first = upd.where(F.pmod(F.xxhash64("change_id"), F.lit(2)) == 0)
    table.apply(first)
    # A run that wrote its files but stopped before its commit row.
    mem.limit(3).write.parquet(f"{folder}/versions/stopped-run/members")
    assert table.current_version() == 1
    table.apply(upd)
    _check(_as_dict(table.members().toPandas()), replay(mem.toPandas(), upd.toPandas()))
    assert table.current_version() == 2
