"""Jobs that continue from the tables an earlier run left."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playerlens.plans import jobs
from playerlens.schema import GAME_EVENTS_SCHEMA
from playerlens.sources.versions import VersionedTable
from tests.helpers import rows_of

START = 1714953600000


@pytest.fixture()
def base(spark, tmp_path):
    """Made-up tables: players 1 and 2 flood, player 3 is allowlisted and blocked all the same."""
    rows = [(f"k{i}", i, 1, p, 1, 5, 1, START + 10 * i + 60_000 * p, 4, 0, 0, 0, 0, "hi", dt.datetime(2024, 5, 6))
            for p in (1, 2) for i in range(12)]
    rows += [("a", 90 + i, 1, 3, 1, 5, 1, START + 1000 * i, 0, 0, 0, 0, 0, None, dt.datetime(2024, 5, 7)) for i in range(6)]
    spark.createDataFrame(rows, GAME_EVENTS_SCHEMA).write.parquet(f"{tmp_path}/game_events.parquet")
    small = {
        "allowlist": ([("3", None), ("44", None)], "member string, added_at timestamp"),
        "blocklist": ([(3, dt.datetime(2024, 5, 6, 0, 0, 2)), (8, dt.datetime(2024, 5, 6))], "player_id bigint, blocked_at timestamp"),
        "game_target": ([(1, 1, 5, START + 3000, "")], "entry_id bigint, target_type int, online_number bigint, now_time bigint, params string"),
        "activity_counters": ([(1, 5, 1, 100, START, None), (2, 6, 1, 7, START, None)],
                              "game_id int, session_id bigint, player_id bigint, total_events bigint, last_seen_ms bigint, expires_at timestamp"),
    }
    for name, (held, schema) in small.items():
        spark.createDataFrame(held, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_additive_runs_apply_once(spark, base, tmp_path):
    state = f"{tmp_path}/state"
    total = lambda df: df.agg(F.sum("online_number")).first()[0]
    first = total(jobs.game_metrics_job(spark, base, state=state, run_id="monday"))
    assert total(jobs.game_metrics_job(spark, base, state=state, run_id="monday")) == first
    assert total(jobs.game_metrics_job(spark, base, state=state, run_id="tuesday")) == 2 * first - 5

    counted = lambda df: {(r.game_id, r.player_id): r.total_events for r in df.collect()}
    assert counted(jobs.merge_counters_add(spark, base, state=state, run_id="a"))[1, 1] == 112
    assert counted(jobs.merge_counters_add(spark, base, state=state, run_id="a"))[1, 1] == 112
    pruned = counted(jobs.prune_state(spark, base, removals=[2], state=state))
    assert pruned[1, 1] == 112 and (2, 1) not in pruned
    assert (2, 1) not in counted(jobs.merge_counters_add(spark, base, state=state, run_id="b"))


def test_lifted_blocks_stay_lifted(spark, base, tmp_path):
    state = f"{tmp_path}/state"
    blocked = lambda: {r.player_id for r in jobs.flood_block_job(spark, base, state=state).collect()}
    assert blocked() == {1, 2, 3, 8}
    returned = jobs.lift_blocks_job(spark, base, state=state)
    assert sorted(r.ts_ms - START for r in returned.collect()) == [2000, 3000, 4000, 5000]
    assert jobs.lift_blocks_job(spark, base, state=state).count() == 0
    assert blocked() == {1, 2, 8}
    # An appeal: the windows that caused the block must not cause it again.
    appeal = spark.createDataFrame([(1,)], "player_id bigint")
    assert jobs.lift_blocks_job(spark, base, appeal, state=state).count() == 0
    assert blocked() == {2, 8}


def test_interrupted_change_leaves_the_table(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, f"{tmp_path}/t", lambda: spark.range(1))
    table.replace(lambda df: df.union(df))

    def broken(df):
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        table.replace(broken, "x")
    assert table.read().count() == 2 and not table.applied("x")
    assert rows_of(table.replace(lambda df: df.limit(1), "x")) == rows_of(table.replace(broken, "x"))
