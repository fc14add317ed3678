"""Byte-level encoding against the tokenizer library, which splits with a regular expression."""

from __future__ import annotations

import random
from hashlib import sha256

import tiktoken
from pyspark.sql import functions as F

from playerlens.llm.byte_pairs import decode, encode, merge_pairs
from playerlens.llm.byte_tokens import SPLIT, read_ranks
from playerlens.llm.queries import byte_pair_tokens

PARTS = ["'", "s", "t", "re", "ve", "ll", "d", "m", "S", " ", "  ", "\n", "\t", " ", "　", "a", "é", "1", "²", "Ⅷ",
         "!", "?", "'s", "'ll", "’s", "\0", "日", "😀", "é", "‍", "<|endoftext|>"]


def odd_texts():
    rng = random.Random(9)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(3000)]
    return [*texts, None, "", " ", "'", "a" * 3000, " " * 3000, "ab" * 2000, "'" * 999, "word and 12 more's " * 20_000, *texts[:50]]


def test_equals_the_library(spark, tmp_path):
    texts, ranks = odd_texts(), read_ranks()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens string, ids int")
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_pair_tokens(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        expected = (i, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())
        assert tuple(found[i]) == expected, text


def test_tokens_keep_their_offsets(spark):
    ranks = read_ranks()
    table = spark.createDataFrame([("It's 日本, naïve!",), ("",)], "text string")
    rows = table.select("text", encode(F.col("text"), ranks).alias("tokens")).withColumn("bytes", decode(F.col("tokens"), ranks)).collect()
    pieces = {i: p for p, i in ranks.items()}
    for r in rows:
        ends = [0, *r.tokens.ends]
        assert [r.text.encode()[a:b] for a, b in zip(ends, ends[1:])] == [pieces[i] for i in r.tokens.ids]
        assert bytes(r.bytes) == r.text.encode()
    assert table.limit(0).select(encode(F.col("text"), ranks)).collect() == []


def test_lowest_rank_merges_first():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"aa": 5, b"aab": 6}
    assert merge_pairs(b"abc", ranks) == [0, 3]
    assert merge_pairs(b"aaa", ranks) == [5, 0]
    assert merge_pairs(b"aabb", ranks) == [6, 1]
