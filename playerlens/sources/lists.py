"""The moderation lists: allowlist, blocklist and masking vocabulary.

Lists are stored as tables and re-read by every job run and every
micro-batch, so an operator's edit takes effect on the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playerlens.functions.text import literal_alternation, member_player_id


def load_allowlist(members: DataFrame) -> DataFrame:
    """Raw set members -> one row per distinct player id they name.

    A member names a player when, trimmed of blanks and tabs, it is an
    optional sign and decimal digits within BIGINT range; junk such as
    ``12.5``, ``abc``, ``0x1F`` or ``1e3`` names nobody."""
    return (members
            .select(member_player_id(F.col("member")).alias("player_id"))
            .where(F.col("player_id").isNotNull())
            .distinct())


def load_blocklist(blocked: DataFrame) -> DataFrame:
    """One row per blocked player with the earliest start of its block."""
    return (blocked.where(F.col("player_id").isNotNull())
            .groupBy("player_id").agg(F.min("blocked_at").alias("blocked_at")))


def load_vocabulary(words: DataFrame) -> DataFrame:
    """Distinct literal words, kept exactly (no trimming or case folding);
    null and empty words are dropped since they would match everywhere."""
    return words.where(F.col("word").isNotNull() & (F.length("word") > 0)).select("word").distinct()


def vocabulary_pattern(words: DataFrame) -> str | None:
    """Compile the vocabulary into one pattern that prefers longer words.

    The vocabulary is the only list brought to the driver: a curated list of
    fixed size, not event data."""
    return literal_alternation(r["word"] for r in load_vocabulary(words).collect())
