"""Texts that contain listed phrases, for lists too long for one pattern.

A phrase is indexed under one of its character grams, the one that fewest other
phrases share, so phrases with a common beginning don't meet in one place. Each
distinct text looks up its own grams, and what it finds is compared in full.
Phrases are literal and case-sensitive, and count anywhere in a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from playerlens.config import DEFAULTS
from playerlens.functions.text import mask_literals
from playerlens.operators.joins import sized_broadcast
from playerlens.session import new_run_dir
from playerlens.sources.sinks import save

# A phrase is indexed by grams of the greatest of these lengths that it has.
GRAM_LENGTHS = (1, 2, 4, 16)


def is_long(listed: DataFrame, limit: int = DEFAULTS.pattern_words) -> bool:
    """Whether a list has more rows than one pattern should hold."""
    return listed.limit(limit + 1).count() > limit


def _grams(text: Column, length: int) -> Column:
    """Hashes of all overlapping substrings of ``length`` characters."""
    found = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))
    return F.array_distinct(F.transform(found, lambda gram: F.xxhash64(gram, F.lit(length))))


def phrase_matches(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each distinct ``text`` with each distinct ``phrase`` in it; nulls and empty phrases match nothing."""
    work = new_run_dir(texts.sparkSession, "phrases")
    number = F.monotonically_increasing_id()
    phrases = save(phrases.select("phrase").where("phrase != ''").distinct().withColumn("phrase_no", number), f"{work}/phrases")
    texts = save(texts.select("text").where("text != ''").distinct().withColumn("text_no", number), f"{work}/texts")

    size, own = F.char_length("phrase"), None
    for length in reversed(GRAM_LENGTHS):
        grams = _grams(F.col("phrase"), length)
        own = F.when(size >= length, grams) if own is None else own.when(size >= length, grams)
    held = phrases.select("phrase_no", F.explode(own).alias("gram"))
    common = held.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    index = held.join(common, "gram").groupBy("phrase_no").agg(F.min_by("gram", F.struct("n", "gram")).alias("gram"))
    index = save(index, f"{work}/index")

    # Texts look up only grams of lengths that some phrase is indexed by.
    ranges = zip(GRAM_LENGTHS, [*(n - 1 for n in GRAM_LENGTHS[1:]), (1 << 31) - 1])
    used = phrases.agg(*[F.max(size.between(low, high)) for low, high in ranges]).first()
    wanted = [_grams(F.col("text"), length) for length, some in zip(GRAM_LENGTHS, used) if some]
    looked = texts.select("text_no", F.explode(F.concat(*wanted) if wanted else F.array().cast("array<bigint>")).alias("gram"))
    candidates = looked.join(sized_broadcast(index), "gram").select("text_no", "phrase_no")
    found = candidates.join(texts, "text_no").join(phrases, "phrase_no").where(F.contains("text", "phrase"))
    return save(found.select("text", "phrase"), f"{work}/matches")


def mask_phrases(chat: DataFrame, phrases: DataFrame, mask: str = DEFAULTS.mask) -> DataFrame:
    """Like ``moderation.mask_chat``, with the words as a table (``phrase``) of any length.

    Each text is masked by a pattern of the few words that it contains."""
    escaped = F.regexp_replace("phrase", r"([\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])", r"\\$1")
    longest_first = F.sort_array(F.collect_list(F.struct(F.char_length("phrase").alias("n"), escaped.alias("word"))), asc=False)
    matches = phrase_matches(chat.select(F.col("mes_content").alias("text")), phrases)
    patterns = matches.groupBy("text").agg(F.array_join(F.transform(longest_first, lambda w: w["word"]), "|").alias("_pattern"))
    patterns = save(patterns, f"{new_run_dir(chat.sparkSession, 'phrases')}/patterns")
    joined = chat.join(patterns, F.col("mes_content") == F.col("text"), "left")
    masked = F.coalesce(mask_literals(F.col("mes_content"), F.col("_pattern"), mask), F.col("mes_content"))
    return joined.select(*[masked.alias(c) if c == "mes_content" else F.col(c) for c in chat.columns],
                         F.col("_pattern").isNotNull().alias("was_masked"))
