"""Hand-computed goldens at the default settings: 3-second windows, flood
threshold 9, idle threshold 4, allowlist {7}. Each scenario line stands for
n events at BASE + offset + 10*i ms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playerlens.operators import counters, metrics, moderation
from playerlens.schema import GAME_EVENTS_SCHEMA
from playerlens.sources.lists import load_allowlist, vocabulary_pattern

BASE = 1704067200000
# game, session, player, role, action, offset, n
SCENARIO = [
    (1, 10, 20001, 3, 1, 0, 9),      # exactly at the flood threshold
    (1, 11, 20002, 3, 2, 0, 8),      # one below it
    (2, 12, 7, 3, 3, 0, 9),          # floods, but allowlisted
    (1, 13, 20003, 4, 0, 100, 4),    # exactly at the idle threshold
    (1, 14, 20003, 4, 0, 200, 3),    # same player, other session, one below
    (1, 13, 20003, 5, 1, 2999, 1),   # role change in window 0's last millisecond
    (1, 10, 20001, 3, 1, 3000, 1),   # first instant of the block
    (1, 11, 20002, 3, 2, 3000, 1),   # a ninth event, but in the next window
]


@pytest.fixture(scope="module")
def events(spark):
    rows, idx = [], 0
    for game, session, player, role, action, offset, n in SCENARIO:
        for i in range(n):
            idx += 1
            rows.append((f"k{idx}", idx, game, player, role, session, 1, BASE + offset + 10 * i, action,
                         0, 0, 0, 0, None, dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, GAME_EVENTS_SCHEMA)


def windows(df, *cols):
    w = ((F.unix_millis("window_start") - BASE) / 3000).cast("int")
    return sorted(tuple(r) for r in df.select(w, *cols).collect())


@pytest.fixture(scope="module")
def blocked(spark, events):
    allowed = load_allowlist(spark.createDataFrame([("7",)], "member string"))
    offenders = moderation.exempt_allowlisted(moderation.detect_flooding(events), allowed)
    empty = spark.createDataFrame([], "player_id bigint, blocked_at timestamp")
    return moderation.merge_blocklist(empty, moderation.new_blocks(offenders))


@pytest.fixture(scope="module")
def clean(events, blocked):
    return moderation.drop_blocked(events, blocked, "as_of")


def test_flooding(events):
    assert windows(moderation.detect_flooding(events), "player_id", "n_events") == [(0, 7, 9), (0, 20001, 9)]


def test_block_starts_at_window_end(blocked):
    rows = blocked.collect()
    assert [(r.player_id, int(r.blocked_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)) for r in rows] == \
        [(20001, BASE + 3000)]


def test_blocking_modes(events, blocked, clean):
    assert clean.count() == 35
    assert moderation.drop_blocked(events, blocked, "snapshot").count() == 26


def test_merge_is_idempotent(blocked):
    again = moderation.merge_blocklist(blocked, blocked)
    assert sorted(again.collect()) == sorted(blocked.collect())


def test_idle(clean):
    got = windows(moderation.detect_idle(clean), "game_id", "session_id", "player_id", "n_idle", "last_role_id")
    assert got == [(0, 1, 13, 20003, 4, 4)]


def test_online_players(clean):
    assert windows(metrics.online_players(clean), "game_id", "online_number") == [(0, 1, 4), (0, 2, 1), (1, 1, 1)]


def test_role_popularity(clean):
    assert windows(metrics.role_popularity(clean), "role_id", "online_number") == \
        [(0, 3, 3), (0, 4, 2), (0, 5, 1), (1, 3, 1)]


def test_running_activity(clean):
    got = sorted(tuple(r) for r in counters.running_activity(clean)
                 .select("game_id", "session_id", "player_id", "total_events").collect())
    assert got == [(1, 10, 20001, 9), (1, 11, 20002, 9), (1, 13, 20003, 5), (1, 14, 20003, 3), (2, 12, 7, 9)]


def test_unique_players(clean):
    assert windows(metrics.unique_players(clean), "game_id", "online_number") == [(0, 1, 3), (0, 2, 1), (1, 1, 1)]


def test_first_role_popularity(clean):
    assert windows(metrics.first_role_popularity(clean), "game_id", "role_id", "online_number") == \
        [(0, 1, 3, 2), (0, 1, 4, 2), (0, 2, 3, 1), (1, 1, 3, 1)]


def test_alerts_render_all_placeholders(clean):
    alert = moderation.render_alerts(moderation.detect_idle(clean)).collect()[0]
    assert alert.subject == "Idle warning"
    assert alert.body == "Player 20003: at 2024-01-01 00:00:00 in game 1 your role 4 was idle."
    assert len(alert.alert_id) == 64


MASK_CASES = [
    ("good game", "good game", False),
    ("you noob", "you ***", True),
    ("noob team, trash noob", "*** team, *** ***", True),
    ("noobie 菜鸟 here", "*** *** here", True),
    ("buy g.ld not gold", "buy *** not gold", True),
    ("NOOB snoobs", "NOOB s***s", True),
    ("", "", False),
    (None, None, False),
]


def _chat(spark, texts):
    rows = [(f"k{i}", i, 1, 1, 1, 1, 1, BASE, 4, 0, 0, 0, 0, t, dt.datetime(2024, 1, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, GAME_EVENTS_SCHEMA)


def test_masking(spark):
    vocab = spark.createDataFrame([(w,) for w in ["noob", "noobie", "trash", "菜鸟", "g.ld", "", None]], "word string")
    pattern = vocabulary_pattern(vocab)
    got = moderation.mask_chat(_chat(spark, [c[0] for c in MASK_CASES]), pattern).orderBy("msg_index").collect()
    assert [(r.mes_content, r.was_masked) for r in got] == [(c[1], c[2]) for c in MASK_CASES]


def test_empty_vocabulary_masks_nothing(spark):
    pattern = vocabulary_pattern(spark.createDataFrame([("",)], "word string"))
    got = moderation.mask_chat(_chat(spark, ["you noob"]), pattern).collect()[0]
    assert (got.mes_content, got.was_masked) == ("you noob", False)


def test_regex_characters_are_literal(spark):
    vocab = spark.createDataFrame([(w,) for w in ["a+b", "[afk]", "(lol)", "g.ld"]], "word string")
    got = moderation.mask_chat(_chat(spark, ["aab [afk] (lol) gold a+b"]), vocabulary_pattern(vocab)).collect()[0]
    assert got.mes_content == "aab *** *** gold ***"


EXAMPLE = ('{"key":"7421-","index":1,"gameId":1,"playerId":20001,"roleId":3,"sessionId":10,"mapId":5,'
           '"timeStamp":1704067200000,"actionType":4,"itemId":0,"monsterType":0,"monsterId":0,'
           '"attackedRoleId":0,"mesContent":"you noob"}')

PARSE_CASES = [
    (EXAMPLE, None),
    (EXAMPLE.replace('"index":1,', '"index":1,"extra":[1,{"a":2}],'), None),
    (EXAMPLE.replace('"playerId":20001', '"playerId":"20001"'), None),
    (EXAMPLE.replace(',"mesContent":"you noob"', ''), None),
    ("  " + EXAMPLE + " \n", None),
    (EXAMPLE.replace('"playerId":20001,', ''), "missing_field"),
    (EXAMPLE.replace('"playerId":20001', '"playerId":"ab"'), "missing_field"),
    (EXAMPLE.replace('"playerId":20001', '"playerId":12.7'), "missing_field"),
    (EXAMPLE.replace('"playerId":20001', '"playerid":20001'), "missing_field"),
    (EXAMPLE.replace('"actionType":4', '"actionType":"chat"'), "missing_field"),
    (EXAMPLE.replace('"timeStamp":1704067200000', '"timeStamp":null'), "missing_field"),
    ("{}", "empty"),
    ("{bad", "malformed"),
    ("null", "malformed"),
    ("[1]", "malformed"),
    ("", "malformed"),
    (EXAMPLE[:60], "malformed"),
]
