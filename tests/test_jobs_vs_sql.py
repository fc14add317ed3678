"""The writing jobs' outputs against SQL statements of what they return."""

from __future__ import annotations

import pytest

from playerlens.plans import jobs
from tests.conftest import sf_dir
from tests.helpers import diff, duck_rows, rows_of

CASES = {
    "flood_block_job": (jobs.flood_block_job, jobs.FLOOD_BLOCK_JOB_SQL),
    "clean_events_job": (jobs.clean_events_job, jobs.CLEAN_EVENTS_JOB_SQL),
    "online_players_after_blocking": (jobs.online_players_after_blocking, jobs.ONLINE_PLAYERS_AFTER_BLOCKING_SQL),
    "idle_alert_job": (jobs.idle_alert_job, jobs.IDLE_ALERT_JOB_SQL),
    "game_metrics_job": (jobs.game_metrics_job, jobs.GAME_METRICS_JOB_SQL),
    "activity_counter_job": (jobs.activity_counter_job, jobs.ACTIVITY_COUNTER_JOB_SQL),
    "merge_counters_add": (jobs.merge_counters_add, jobs.MERGE_COUNTERS_ADD_SQL),
    "merge_counters_if_absent": (jobs.merge_counters_if_absent, jobs.MERGE_COUNTERS_IF_ABSENT_SQL),
    "prune_state": (jobs.prune_state, jobs.PRUNE_STATE_SQL),
    "metrics_compaction": (jobs.metrics_compaction, jobs.METRICS_COMPACTION_SQL),
    "blocking_impact": (jobs.blocking_impact, jobs.BLOCKING_IMPACT_SQL),
    "log_archive_job": (jobs.log_archive_job, jobs.LOG_ARCHIVE_JOB_SQL),
    "chat_moderation_job": (jobs.chat_moderation_job, jobs.CHAT_MODERATION_JOB_SQL),
    "moderation_daily_summary": (jobs.moderation_daily_summary, jobs.MODERATION_DAILY_SUMMARY_SQL),
}

# params is one of the stored values of a key: any choice is right.
IGNORED = {"metrics_compaction": {"params"}}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, dataset):
    fn, sql = CASES[name]
    base = sf_dir(dataset)
    got = fn(spark, base)
    cols = [c for c in got.columns if c not in IGNORED.get(name, set())]
    mine = rows_of(got, cols)
    theirs = duck_rows(base, sql, cols)
    assert mine == theirs, diff(mine, theirs)
