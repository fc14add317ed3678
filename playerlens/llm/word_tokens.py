"""BPE token ids of texts from a table of distinct words, and texts back from ids.

A word-level BPE vocabulary encodes each white-space separated word on its
own, and a corpus repeats a small set of words most of the time. Spark splits
all texts into words and counts them; every frequent word is encoded once;
each text then takes its ids from that table, word by word, in order. The
table is cut at a fixed number of words, so that it can be sent to every
task. Words below the cut are encoded once per batch where they stand. No word
occurrence crosses the network.

Decoding looks every id up in the vocabulary and joins the pieces with spaces.

Null texts count as empty; an empty text has no ids and decodes to an empty
text. Text of a special token gives that token.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer

from playerlens.llm.common import stored

# White space as in ASCII; the tokenizer itself handles any other.
SPACE = "[\\x20\\x09-\\x0D]+"
TABLE_WORDS = 200_000
ROWS_AT_ONCE = 1000


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text. ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _word_ids(tokenizer: Tokenizer, words: list[bytes]) -> dict[bytes, bytes]:
    texts = [w.decode("utf-8") for w in words]
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {w: np.array(e.ids, dtype=np.int32).tobytes() for w, e in zip(words, found)}


def _loaded(model: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_words(docs: DataFrame, text_col: str = "text", limit: int = TABLE_WORDS) -> DataFrame:
    """The most frequent words of all texts, at most ``limit``; words tied at the cut stay out."""
    words = docs.select(F.explode(F.split(text_col, SPACE)).alias("word")).where("word != ''")
    counts = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "words")
    total, least = 0, 1
    # One row per distinct count, from the highest: few even for a huge corpus.
    for n, held in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        total += held
        if total > limit:
            least = n + 1
            break
    return counts.where(F.col("n") >= least)


def encode(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids", limit: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with ``ids_col``, the token ids of ``text_col`` under the tokenizer ``model``."""

    @F.arrow_udf("binary")
    def encode_word(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _loaded(model)
        for batch in batches:
            words = batch.cast(pa.binary()).to_pylist()
            yield pa.array(list(_word_ids(tokenizer, words).values()), pa.binary())

    words = frequent_words(docs, text_col, limit).select("word", encode_word("word").alias("ids"))
    table = docs.sparkSession.sparkContext.broadcast({w.encode(): bytes(ids) for w, ids in words.toLocalIterator()})

    @F.arrow_udf("array<int>")
    def encode_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, known = _loaded(model), table.value
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                texts = batch.slice(at, ROWS_AT_ONCE).cast(pa.binary()).to_pylist()
                split = [(t or b"").split() for t in texts]
                rare = _word_ids(tokenizer, list({w for words in split for w in words if w not in known}))
                ids = [b"".join([known[w] if w in known else rare[w] for w in words]) for words in split]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype=np.int32))

    return docs.withColumn(ids_col, encode_text(text_col))


def decode(ids: Column, model: str) -> Column:
    """The text of an array of token ids, special tokens included."""
    described = json.loads(model)
    vocabulary = described["model"]["vocab"] | {t["content"]: t["id"] for t in described["added_tokens"]}
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece

    @F.arrow_udf("string")
    def join_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_id = pa.array(pieces)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ends = pc.subtract(rows.offsets, rows.offsets[0])
                yield pc.binary_join(pa.ListArray.from_arrays(ends, by_id.take(rows.flatten())), " ")

    return join_pieces(ids)
