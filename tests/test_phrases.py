"""Long word lists, joined to texts, against plain substring search."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from playerlens.functions.text import literal_alternation
from playerlens.operators import audit, moderation, phrases
from playerlens.sources import tables
from tests.conftest import sf_dir

ODD = ["a+b", "[afk]", "g.ld", "\\E$1", "(lol)", "金币", "🎮🎮", "noob", "noobie", "two\nlines", " ", "x" * 40, "", None]


def made_up(seed: int) -> tuple[list, list]:
    """Texts and phrases made up for the test: few letters, so that matches and shared beginnings abound."""
    rng = random.Random(seed)
    word = lambda most: "".join(rng.choice("ab 🎮é") for _ in range(rng.randrange(most)))
    listed = [word(6) for _ in range(60)] + ["the same beginning of " + word(9) for _ in range(60)] + ODD
    texts = [word(40) for _ in range(200)] + [f"{word(9)}{rng.choice(listed)}{word(9)}" for _ in range(300)]
    return texts + texts[:50] + ["", None, "ab" * 20_000 + "a+b"], listed


@pytest.mark.parametrize("seed", [1, 2])
def test_phrase_matches(spark, seed):
    texts, listed = made_up(seed)
    expected = sorted((t, p) for t in set(texts) for p in set(listed) if t and p and p in t)
    found = phrases.phrase_matches(spark.createDataFrame([(t,) for t in texts], "text string"),
                                   spark.createDataFrame([(p,) for p in listed], "phrase string"))
    assert sorted(map(tuple, found.collect())) == expected


def test_no_texts_or_phrases(spark):
    texts, listed = spark.createDataFrame([("a",)], "text string"), spark.createDataFrame([("a",)], "phrase string")
    assert phrases.phrase_matches(texts.limit(0), listed).count() == 0
    assert phrases.phrase_matches(texts, listed.limit(0)).count() == 0


def test_masks_of_a_long_list_equal_those_of_one_pattern(spark):
    texts, listed = made_up(3)
    chat = spark.createDataFrame(list(enumerate(texts)), "id int, mes_content string")
    table = spark.createDataFrame([(p,) for p in listed], "phrase string")
    expected = moderation.mask_chat(chat, literal_alternation(listed), "*$1*")
    assert sorted(phrases.mask_phrases(chat, table, "*$1*").collect()) == sorted(expected.collect())


def test_word_hits_of_a_long_list(spark):
    base = sf_dir("sf0.001")
    events, words = tables.game_events(spark, base), tables.vocabulary(spark, base)
    assert sorted(audit.chat_word_hits(events, words, pattern_words=5).collect()) == sorted(audit.chat_word_hits(events, words).collect())


def test_the_plan_does_not_grow_with_the_list(spark):
    words = spark.range(100_000).select(F.concat(F.lit("word"), "id").alias("word"))
    events = spark.createDataFrame([(4, 1, "say word99999!"), (4, 2, "nothing")], "action_type int, player_id bigint, mes_content string")
    hits = audit.chat_word_hits(events, words).where("n_messages > 0")
    assert len(hits._jdf.queryExecution().toString()) < 100_000
    assert sorted(r.word for r in hits.collect()) == ["word9", "word99", "word999", "word9999", "word99999"]
