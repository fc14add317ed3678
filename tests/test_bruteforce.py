"""Spark results against small pure-Python versions of the same rules, run
over whole sample tables (including the copy with nulls and repeats)."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
from collections import Counter

import pytest

from playerlens.operators import moderation
from playerlens.sources import tables
from playerlens.sources.lists import vocabulary_pattern
from tests.conftest import sf_dir

DATASETS = ["sf0.01", "odd"]
INT_RANGES = {"int": (-2 ** 31, 2 ** 31 - 1), "bigint": (-2 ** 63, 2 ** 63 - 1)}
WIRE = [("key", "msg_key", "string"), ("index", "msg_index", "bigint"), ("gameId", "game_id", "int"),
        ("playerId", "player_id", "bigint"), ("roleId", "role_id", "bigint"), ("sessionId", "session_id", "bigint"),
        ("mapId", "map_id", "bigint"), ("timeStamp", "ts_ms", "bigint"), ("actionType", "action_type", "int"),
        ("itemId", "item_id", "bigint"), ("monsterType", "monster_type", "int"), ("monsterId", "monster_id", "bigint"),
        ("attackedRoleId", "attacked_role_id", "bigint"), ("mesContent", "mes_content", "string")]
REQUIRED = ["gameId", "playerId", "roleId", "sessionId", "timeStamp", "actionType"]


def _int(value, kind):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        text = str(value)
    elif isinstance(value, str):
        text = value
    else:
        return None
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    n = int(text)
    lo, hi = INT_RANGES[kind]
    return n if lo <= n <= hi else None


def _parse(value):
    try:
        obj = json.loads(value)
    except (ValueError, TypeError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if not obj:
        return "empty", None
    out = {}
    for wire, col, kind in WIRE:
        v = obj.get(wire)
        if kind == "string":
            out[col] = v if (isinstance(v, str) or v is None) else json.dumps(v, separators=(",", ":"))
        else:
            out[col] = _int(v, kind)
    if any(out[dict((w, c) for w, c, _ in WIRE)[w]] is None for w in REQUIRED):
        return "missing_field", None
    return None, out


NULL_WORDS = {"", "null", "undefined"}


def _null_like(v):
    return v is None or (isinstance(v, str) and v.strip().lower() in NULL_WORDS)


def _text(v):
    if isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else str(v)


def _money(v):
    t = _text(v)
    if t is None:
        return None
    t = t.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    q = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < decimal.Decimal(10) ** 16 else None


def _rate(v):
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    t = v.strip()
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def _time(v):
    t = _text(v)
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t.strip()):
        return None
    try:
        return dt.datetime.strptime(t.strip(), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _flag(v):
    t = _text(v)
    t = t.strip().lower() if t is not None else None
    return {"true": True, "1": True, "false": False, "0": False}.get(t)


def _normalize(body):
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        obj = {}
    get = {k: (None if _null_like(obj.get(k)) else obj.get(k)) for k in
           ["playerId", "gameId", "level", "balance", "winRate", "createdAt", "nickname", "vip"]}

    def integer(v, kind):
        t = _text(v)
        return _int(t.strip(), kind) if t is not None else None

    level = integer(get["level"], "int")
    balance = _money(get["balance"])
    nick = get["nickname"]
    return {
        "player_id": integer(get["playerId"], "bigint"), "game_id": integer(get["gameId"], "int"),
        "level": 0 if level is None else level,
        "balance": decimal.Decimal("0.00") if balance is None else balance,
        "win_rate": _rate(get["winRate"]) if get["winRate"] is not None else None,
        "created_at": _time(get["createdAt"]),
        "nickname": nick if isinstance(nick, str) else (None if nick is None or isinstance(nick, (dict, list))
                                                        else _text(nick)),
        "vip": _flag(get["vip"]),
    }


def _mask(text, words, mask="***"):
    if text is None:
        return None, False
    words = sorted({w for w in words if w}, key=len, reverse=True)
    out, i, hit = [], 0, False
    while i < len(text):
        for w in words:
            if text.startswith(w, i):
                out.append(mask)
                i += len(w)
                hit = True
                break
        else:
            out.append(text[i])
            i += 1
    return "".join(out), hit


@pytest.mark.parametrize("dataset", DATASETS)
def test_masking_matches_python_scan(spark, dataset):
    base = sf_dir(dataset)
    words = [r.word for r in tables.vocabulary(spark, base).collect() if r.word]
    events = tables.game_events(spark, base)
    chat = moderation.chat_events(events)
    masked = moderation.mask_chat(chat, vocabulary_pattern(tables.vocabulary(spark, base)))
    # Rows may repeat a key with other text, so compare as multisets.
    expected = Counter((r.msg_index, r.ingest_ts, *_mask(r.mes_content, words)) for r in chat.collect())
    got = Counter((r.msg_index, r.ingest_ts, r.mes_content, r.was_masked) for r in masked.collect())
    assert got == expected


def test_masking_matches_python_scan_on_random_text(spark):
    import random

    from playerlens.operators.moderation import mask_chat
    from playerlens.schema import GAME_EVENTS_SCHEMA

    # Made-up words that overlap, nest and contain regex characters.
    words = ["ab", "abc", "bca", "c.", "a+b", "(x)", "菜鸟", "菜", "鸟菜", " a", "[z]"]
    pieces = words + ["a", "b", "c", "x", "z", " ", ".", "+", "(", ")", "[", "]", "菜", "A", "é", "🙂"]
    rng = random.Random(7)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    rows = [(f"k{i}", i, 1, 1, 1, 1, 1, 0, 4, 0, 0, 0, 0, t, None) for i, t in enumerate(texts)]
    chat = spark.createDataFrame(rows, GAME_EVENTS_SCHEMA)
    vocab = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.msg_index: (r.mes_content, r.was_masked) for r in mask_chat(chat, vocabulary_pattern(vocab)).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _mask(t, words), t
