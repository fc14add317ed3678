"""Reports for staff: against SQL where it can state them, else against plain Python."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from playerlens.plans import insights, jobs
from playerlens.sources import tables
from playerlens.sources.lists import load_allowlist, load_blocklist
from tests.conftest import sf_dir
from tests.helpers import diff, duck_rows, rows_of

CASES = {
    "retention_cohorts": (insights.retention_cohorts, insights.RETENTION_COHORTS_SQL),
    "repeated_chat_texts": (insights.repeated_chat_texts, insights.REPEATED_CHAT_TEXTS_SQL),
    "flood_episodes": (insights.flood_episodes, insights.FLOOD_EPISODES_SQL),
    "missing_message_ranges": (insights.missing_message_ranges, insights.MISSING_MESSAGE_RANGES_SQL),
    "frequent_coplayers": (insights.frequent_coplayers, insights.FREQUENT_COPLAYERS_SQL),
    "blocked_text_matches": (insights.blocked_text_matches, insights.BLOCKED_TEXT_MATCHES_SQL),
    "flood_rule_comparison": (insights.flood_rule_comparison, insights.FLOOD_RULE_COMPARISON_SQL),
    "error_signatures": (insights.error_signatures, insights.ERROR_SIGNATURES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_insight_matches_sql(spark, name, dataset):
    fn, sql = CASES[name]
    got = fn(spark, sf_dir(dataset))
    mine, theirs = rows_of(got), duck_rows(sf_dir(dataset), sql, got.columns)
    assert mine == theirs, diff(mine, theirs)


def test_idle_episodes(spark):
    base = sf_dir("sf0.01")
    alerts = jobs.idle_alert_job(spark, base).orderBy("game_id", "session_id", "player_id", "window_start").collect()
    expected = []
    for a in alerts:
        key = (a.game_id, a.session_id, a.player_id)
        if expected and expected[-1][:3] == list(key) and expected[-1][4] == a.window_start:
            expected[-1][4:] = [a.window_end, expected[-1][5] + 1, expected[-1][6] + a.n_idle, a.last_role_id, a.last_ts_ms]
        else:
            expected.append([*key, a.window_start, a.window_end, 1, a.n_idle, a.last_role_id, a.last_ts_ms])
    assert sorted(map(list, insights.idle_episodes(spark, base).collect())) == sorted(expected)


def test_block_evidence(spark):
    base = sf_dir("sf0.01")
    events = tables.game_events(spark, base)
    rows = insights.block_evidence(spark, base).collect()
    assert rows
    for r in rows[:5]:
        start, end = (int(t.timestamp() * 1000) for t in (r.window_start, r.blocked_at))
        held = events.where((F.col("player_id") == r.player_id) & (F.col("ts_ms") >= start) & (F.col("ts_ms") < end)).collect()
        said = sorted((e.ts_ms, e.msg_index, e.mes_content) for e in held if e.action_type == 4 and e.mes_content is not None)
        assert end - start == 3000 and r.n_events == len(held) >= 9
        assert r.chat == [text for _, _, text in said] and r.game_ids == sorted({e.game_id for e in held})


def replayed_in_seconds(spark, base):
    """The history and the latencies of a plain second-by-second replay."""
    events = sorted(tables.game_events(spark, base).select("player_id", "ts_ms", F.unix_micros("ingest_ts").alias("at")).collect(), key=lambda r: r.at)
    exempt = {r.player_id for r in load_allowlist(tables.allowlist(spark, base)).collect()}
    start = {r.player_id: r.blocked_at.timestamp() * 1000 for r in load_blocklist(tables.blocklist(spark, base)).collect()}
    final = {r.player_id: r.blocked_at.timestamp() * 1000 for r in jobs.flood_block_job(spark, base).collect()}
    counts, history, first, passed = defaultdict(int), [], {}, defaultdict(int)
    for second, batch in groupby(events, key=lambda r: r.at // 1_000_000):
        batch, found = list(batch), {}
        for r in batch:
            if start.get(r.player_id, float("inf")) <= r.ts_ms:
                first.setdefault(r.player_id, second)
        for r in batch:
            end = r.ts_ms - r.ts_ms % 3000 + 3000
            counts[r.player_id, end] += 1
            if counts[r.player_id, end] == 9 and r.player_id not in exempt:
                found[r.player_id] = min(end, found.get(r.player_id, end))
            if r.player_id in final and r.player_id not in first and r.ts_ms >= final[r.player_id]:
                passed[r.player_id] += 1
        for player, end in found.items():
            if end < start.get(player, float("inf")):
                history.append((second, player, end, start.get(player)))
                start[player] = end
    return history, {p: (first.get(p), passed[p]) for p in final}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_blocks_second_by_second(spark, dataset):
    base = sf_dir(dataset)
    history, latency = replayed_in_seconds(spark, base)
    ms = lambda t: t and t.timestamp() * 1000
    got = insights.blocklist_history(spark, base).collect()
    assert sorted((ms(r.batch_start) // 1000, r.player_id, ms(r.blocked_at), ms(r.replaced_at) or 0) for r in got) == \
        sorted((s, p, e, b or 0) for s, p, e, b in history)
    got = insights.live_block_latency(spark, base).collect()
    assert {r.player_id: (r.first_drop_at and ms(r.first_drop_at) // 1000, r.n_passed) for r in got} == latency
