"""Conversations rebuilt from the quotations in replies.

Mail and forum replies repeat what they answer, marked with ``>``, and quotes
of quotes with ``>>``. Each message is split into passages: neighbouring lines
of one quote level, up to a blank line. Passages are normalised and hashed, and
a quoted passage is traced to the first message of the thread that wrote it.
The message that most of the nearest quotes lead to is the one being answered.
Following the answers gives conversations; their messages keep only their own
lines.

Passages are compared without case and with single blanks in place of line
ends, so requoting and wrapping to another width don't matter. As replies often
quote a part only, the sentences and lines of a passage are hashed too. A
passage that many messages share is one row of the index, whoever quotes it. A
quote never leads to its own message or a later one. Messages without a
traceable quote begin a conversation; of several messages that equally many
quotes of the nearest level lead to, the latest is answered. Null texts count as
empty, and a text may be of any length; rows without an id are left out, and
rows repeated with the same id are one message. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from playerlens.llm.common import stored
from playerlens.llm.components import tree_roots

_MARKS = r"^(\s*>)+\s?"


# Between a sentence and the next.
_SENTENCE_END = r"(?<=[.!?]) |(?<=[。！？]) ?"


def _normalised(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def split_quotes(text: Column) -> Column:
    """The lines of a text, each with its quote ``level`` (0: the author's own) and ``content``."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n")

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        level = F.length(marks) - F.length(F.replace(marks, F.lit(">")))
        return F.struct(level.alias("level"), F.regexp_replace(line, _MARKS, "").alias("content"))

    return F.transform(lines, parsed)


def passages(lines: Column) -> Column:
    """The ``level`` and ``lines`` of each passage, from the ``lines`` that :func:`split_quotes` gives."""
    before = F.concat(F.array(F.lit(None)), F.slice(lines, 1, F.size(lines) - 1))
    begins = F.zip_with(lines, before, lambda line, last: last.isNull() | (line["level"] != last["level"]) | (F.trim(last["content"]) == ""))
    starts = F.filter(F.transform(begins, lambda new, i: F.when(new, i + 1)), lambda i: i.isNotNull())
    ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(lines) + 1))
    held = F.zip_with(starts, ends, lambda start, end: F.slice(lines, start, end - start))
    return F.transform(held, lambda part: F.struct(part[0]["level"].alias("level"), part["content"].alias("lines")))


def _hashes(lines: Column) -> Column:
    """Hashes of a passage, its sentences and its lines."""
    whole = _normalised(F.array_join(lines, " "))
    parts = F.concat(F.array(whole), F.split(whole, _SENTENCE_END), F.transform(lines, _normalised))
    return F.array_distinct(F.transform(F.filter(parts, lambda part: part != ""), lambda part: F.xxhash64(part)))


def linked_conversations(
    messages: DataFrame, id_col: str = "message_id", thread_col: str = "thread", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Per message: ``conversation`` (its first message), id, ``reply_to``, role, ``text`` without quotes and ``chat``.

    Ids are numbers in order of time; within a conversation they give the order
    of replies. ``chat`` is the message as a chat turn with its role marked."""
    parsed = stored(
        messages.where(F.col(id_col).isNotNull())
        .select(
            F.col(id_col).cast("long").alias("id"),
            F.coalesce(F.col(thread_col).cast("string"), F.lit("")).alias("thread"),
            F.coalesce(F.col(role_col), F.lit("unknown")).alias("role"),
            split_quotes(F.col(text_col)).alias("lines"),
        )
        .dropDuplicates(["id"]),
        "messages",
    )
    quoted = parsed.select("id", "thread", F.explode(passages(F.col("lines"))).alias("passage"))
    hashed = quoted.select("id", "thread", "passage.level", F.explode(_hashes(F.col("passage.lines"))).alias("hash"))

    written = hashed.where("level = 0").groupBy("thread", "hash").agg(F.min("id").alias("writer"))
    traced = hashed.where("level > 0").join(written, ["thread", "hash"]).where("writer < id")
    votes = traced.groupBy("id", "level", "writer").count()
    # Nearest level first, then most passages and parts of them, then the latest message.
    best = F.max_by("writer", F.struct(-F.col("level"), F.col("count"), F.col("writer")))
    replies = stored(votes.groupBy("id").agg(best.alias("reply_to")), "replies")

    conversations = tree_roots(replies.select(F.col("id").alias("node"), F.col("reply_to").alias("parent")))
    own = F.filter("lines", lambda line: line["level"] == 0)
    text = F.trim(F.array_join(F.transform(own, lambda line: line["content"]), "\n"), F.lit(" \n\t"))
    return (
        parsed.join(replies, "id", "left")
        .join(conversations, F.col("id") == F.col("node"), "left")
        .select(F.coalesce("root", "id").alias("conversation"), "id", "reply_to", "role", text.alias("text"))
        .select("*", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n")).alias("chat"))
        .withColumnRenamed("id", id_col)
    )
