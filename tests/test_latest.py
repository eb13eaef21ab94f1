"""Latest-version merges: corrections win, copies collapse, re-runs change nothing."""

from __future__ import annotations

import datetime as dt

from cohortlab.operators.latest import latest_versions, merge_latest
from tests.conftest import rows_of

KEY = ["game_id", "team_id", "player_id"]
SCHEMA = "game_id long, team_id long, player_id long, pts double, ingested_at timestamp"


def _t(day: int) -> dt.datetime:
    return dt.datetime(2020, 1, day, 12, 0, 0)


def test_corrections_win_and_copies_collapse(spark):
    rows = [
        (1, 7, 5, 10.0, _t(1)),
        (1, 7, 5, 10.0, _t(1)),  # an exact copy
        (1, 7, 5, 12.0, _t(3)),  # a later correction
        (1, 7, 6, 4.0, _t(2)),
    ]
    got = {tuple(r[c] for c in KEY): r.pts for r in latest_versions(spark.createDataFrame(rows, SCHEMA), KEY, "ingested_at").collect()}
    assert got == {(1, 7, 5): 12.0, (1, 7, 6): 4.0}


def test_merging_is_idempotent_and_order_free(spark):
    first = spark.createDataFrame([(1, 7, 5, 10.0, _t(1)), (2, 7, 5, 8.0, _t(2))], SCHEMA)
    late = spark.createDataFrame([(1, 7, 5, 10.0, _t(1)), (1, 7, 5, 11.0, _t(5))], SCHEMA)
    stale = spark.createDataFrame([(2, 7, 5, 1.0, _t(1))], SCHEMA)
    a = merge_latest(merge_latest(first, late, KEY, "ingested_at"), stale, KEY, "ingested_at")
    b = merge_latest(merge_latest(first, stale, KEY, "ingested_at"), late, KEY, "ingested_at")
    again = merge_latest(a, late, KEY, "ingested_at")
    assert rows_of(a) == rows_of(b) == rows_of(again)
    assert {(r.game_id, r.pts) for r in a.collect()} == {(1, 11.0), (2, 8.0)}


def test_columns_to_deal_by_change_nothing(spark):
    rows = [(i % 3 or None, i % 2, i % 5 or None, float(i % 7), _t(i % 7 + 1)) for i in range(200)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "team_id + 1 as side")
    expected = rows_of(latest_versions(frame, KEY, "ingested_at"))
    for dealt_by in ("side", ["side"], ["game_id", "side"]):
        assert rows_of(latest_versions(frame, KEY, "ingested_at", dealt_by)) == expected
