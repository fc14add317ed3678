"""Values that clients and operators control must neither stop a job nor be
mistaken for something else."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from playerlens.functions.text import literal_alternation, mask_literals
from playerlens.operators import moderation
from playerlens.sources.lists import vocabulary_pattern

EVENT = '{"gameId":1,"playerId":2,"roleId":3,"sessionId":4,"actionType":0,"timeStamp":%s}'


def test_event_times_out_of_range(spark):
    rows = [(1, 10**18 + i, 0) for i in range(12)] + [(2, 1714953600000 + i, 0) for i in range(9)]
    events = spark.createDataFrame(rows, "player_id bigint, ts_ms bigint, action_type int")
    assert [r.player_id for r in moderation.detect_flooding(events).collect()] == [2]
    blocked = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "player_id bigint, blocked_at timestamp")
    assert moderation.drop_blocked(events, blocked).count() == 21


def test_prefix_tree_prefers_the_longest_word():
    rng = random.Random(3)
    for _ in range(300):
        words = {"".join(rng.choices("ab.", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 9))}
        text = "".join(rng.choices("ab.c", k=30))
        plain = "|".join(re.escape(w) for w in sorted(words, key=len, reverse=True))
        assert re.sub(literal_alternation(words), "#", text) == re.sub(plain, "#", text)


def test_large_vocabulary_masks(spark):
    words = [f"bad{i}x" for i in range(25_000)]
    pattern = vocabulary_pattern(spark.createDataFrame([(w,) for w in words], "word string"))
    text = spark.createDataFrame([("so bad24999x and bad25000x bad7xx",)], "t string")
    assert text.select(mask_literals(F.col("t"), pattern, "***")).first()[0] == "so *** and bad25000x ***x"


def test_cluster_without_shared_folder_is_an_error(spark, monkeypatch):
    from playerlens import session

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(Session())
