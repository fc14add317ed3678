"""Exact duplicates by progressive refinement.

Texts are compared in three steps, each over the rows that the one before
could not tell apart: by length, by a hash of their first characters, and by a
SHA-256 of the whole text. Most texts of a corpus differ in the first two and
are never read in full.

Two texts are equal when they are identical after lower-casing A-Z. A null
text counts as empty. Each input row gives one output row, so rows repeated
with the same id all appear and all count in ``group_size``. The largest id of
a group stays; a null id never wins over another. Columns other than the id
and the text are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playerlens.llm.common import ascii_lower, numbered, stored
from playerlens.operators.joins import sized_broadcast

PREFIX_CHARS = 256


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False
) -> DataFrame:
    """Per row: its id, ``keep_id`` (the id that stays), ``group_size`` and ``kept``.

    With ``hash_all`` the rows that no other row can equal are hashed too, and
    ``text_sha256`` holds the digest of every row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).alias("len"))

    lengths = stored(_repeated(rows, ["len"]), "lengths")
    start = F.xxhash64(ascii_lower(F.substring("text", 1, PREFIX_CHARS)))
    starts = stored(
        _repeated(rows.join(sized_broadcast(lengths), "len").select("len", start.alias("start")), ["len", "start"]),
        "starts",
    )

    digest = F.sha2(ascii_lower(F.col("text")), 256)
    rows = rows.withColumn("start", start)
    candidates = starts.withColumn("candidate", F.lit(True))
    if hash_all:
        rows = rows.select("id", "len", "start", digest.alias("sha"))
        hashed = rows.join(sized_broadcast(candidates), ["len", "start"], "left")
    else:
        hashed = rows.join(sized_broadcast(candidates), ["len", "start"], "left").withColumn(
            "sha", F.when(F.col("candidate"), digest)
        )
    hashed = stored(hashed.select("id", "candidate", "sha"), "hashed")

    members = hashed.where("candidate")
    # Stored first: Spark splits a text that very many rows share only in a join that aggregates neither side.
    groups = stored(members.groupBy("sha").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    singles = hashed.where("candidate IS NULL").select(
        "id", "sha", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    result = members.join(groups, "sha").select("id", "sha", "keep_id", "group_size").unionByName(singles)
    columns = [F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")]
    return result.select(*columns, *([F.col("sha").alias("text_sha256")] if hash_all else []))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, the one with the largest id; rows that share an id are judged one by one."""
    rows = numbered(docs, "rows")
    keyed = rows.select(F.struct(F.col(id_col).alias("id"), "_row").alias("key"), F.col(text_col).alias("text"))
    extra = exact_duplicates(keyed, "key", "text").where(~F.col("kept")).select("key._row")
    return rows.join(sized_broadcast(stored(extra, "extra_copies")), "_row", "left_anti").drop("_row")


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).count().where("count > 1").select(*keys)
