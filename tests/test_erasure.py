"""Members who deleted their account leave every stored table."""

from __future__ import annotations

import datetime as dt

from playlens.operators.erasure import erase_members
from playlens.sources.schemas import TABLES
from playlens.sources.workspace import run_dir

NAMES = ["video_watched", "app_events", "rec_impressions", "rec_clicks", "members", "member_updates"]


def test_only_members_who_stayed_away_are_erased(spark):
    # Made-up members: 1 deletes the account, 2 deletes it and comes back, 3 stays; 9 was never in the start table.
    def rows(name: str, *values: dict):
        fields = TABLES[name].fieldNames()
        return spark.createDataFrame([tuple(v.get(f) for f in fields) for v in values], TABLES[name])

    def at(day: int) -> dt.datetime:
        return dt.datetime(2024, 4, day)

    tables = {
        "video_watched": rows("video_watched", *[{"event_id": i, "user_id": u} for i, u in enumerate([1, 1, 2, 3, None])]),
        "app_events": rows("app_events", {"event_id": 1, "user_id": 9}, {"event_id": 2}),
        "rec_impressions": rows("rec_impressions", {"impression_id": 10, "user_id": 1}, {"impression_id": 20, "user_id": 2}),
        "rec_clicks": rows("rec_clicks", {"click_id": 1, "impression_id": 10}, {"click_id": 2, "impression_id": 20},
                           {"click_id": 3, "impression_id": 77, "user_id": 1}, {"click_id": 4, "impression_id": 78}),
        "members": rows("members", *[{"user_id": u, "updated_at": at(1)} for u in (1, 2, 3)]),
        "member_updates": rows("member_updates", *[{"change_id": i, "user_id": u, "op": op, "changed_at": at(i + 2)} for i, (u, op) in enumerate(
            [(1, "delete"), (2, "delete"), (2, "upsert"), (9, "upsert"), (9, "delete"), (3, "upsert")])]),
    }
    want = {"video_watched": (5, 2, 3), "app_events": (2, 1, 1), "rec_impressions": (2, 1, 1), "rec_clicks": (4, 2, 2),
            "members": (3, 1, 2), "member_updates": (6, 3, 3)}
    out = run_dir(spark, "erasure-test")
    assert {r[0]: tuple(r)[1:] for r in erase_members(tables, out).collect()} == want

    written = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in NAMES}
    assert written["video_watched"].exceptAll(tables["video_watched"]).isEmpty()
    assert sorted(r.click_id for r in written["rec_clicks"].collect()) == [2, 4]
    again = erase_members(written, run_dir(spark, "erasure-test")).collect()
    assert all(r.rows_erased == 0 and r.rows_before == want[r.table_name][2] for r in again)
