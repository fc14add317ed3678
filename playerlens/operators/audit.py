"""Audits and inspections: delivery gaps, list summaries, counter reports,
allowlist hygiene, redelivery removal, vocabulary hits and moderation totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playerlens.operators import phrases
from playerlens.operators.sequence import with_previous
from playerlens.config import CHAT, DEFAULTS
from playerlens.functions.text import contains_any, literal_alternation, member_player_id
from playerlens.functions.time import timestamp_of_ms
from playerlens.sources.lists import load_allowlist, load_vocabulary
from playerlens.operators.joins import sized_broadcast


BITMAP_BITS = 32_768  # bits in one Spark bitmap (bitmap_construct_agg)


def delivery_audit(events: DataFrame, bucket: int = 10_000) -> DataFrame:
    """Lost and repeated producer sequence numbers, bucket by bucket.

    Distinct sequence numbers are counted exactly with Spark's bitmap
    aggregates: each task ORs the numbers it sees into one 4 KB bitmap per
    32,768-wide slice of a bucket, so the shuffle carries bitmaps rather than
    one row per message, and copies of a message cost nothing extra."""
    idx = F.col("msg_index")
    start = idx - F.pmod(idx, F.lit(bucket))
    pos = idx - start
    slices = (events.select(start.alias("bucket_start"), idx.alias("msg_index"),
                            F.floor(pos / BITMAP_BITS).alias("_slice"), F.pmod(pos, F.lit(BITMAP_BITS)).alias("_bit"))
              .groupBy("bucket_start", "_slice")
              .agg(F.min("msg_index").alias("_lo"), F.max("msg_index").alias("_hi"),
                   F.count(F.lit(1)).alias("_rows"), F.bitmap_construct_agg("_bit").alias("_bits"))
              .select("bucket_start", "_lo", "_hi", "_rows", F.bitmap_count("_bits").alias("_distinct")))
    per_bucket = slices.groupBy("bucket_start").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_rows").alias("received"),
        F.sum("_distinct").alias("_distinct"))
    expected = F.col("_hi") - F.col("_lo") + 1
    return per_bucket.select("bucket_start", expected.alias("expected"),
                             F.col("received").cast("bigint").alias("received"),
                             (expected - F.col("_distinct")).cast("bigint").alias("missing"),
                             (F.col("received") - F.col("_distinct")).cast("bigint").alias("duplicates"))


def list_summary(allow_members: DataFrame, blocked: DataFrame, words: DataFrame) -> DataFrame:
    """Size and id range of the allowlist and blocklist; size of the vocabulary."""
    allow = load_allowlist(allow_members).agg(
        F.lit("allowlist").alias("list_name"), F.count(F.lit(1)).alias("size"),
        F.min("player_id").alias("min_id"), F.max("player_id").alias("max_id"))
    block = blocked.select("player_id").distinct().agg(
        F.lit("blocklist").alias("list_name"), F.count(F.lit(1)).alias("size"),
        F.min("player_id").alias("min_id"), F.max("player_id").alias("max_id"))
    vocab = load_vocabulary(words).agg(
        F.lit("vocabulary").alias("list_name"), F.count(F.lit(1)).alias("size"),
        F.lit(None).cast("bigint").alias("min_id"), F.lit(None).cast("bigint").alias("max_id"))
    return allow.unionByName(block).unionByName(vocab)


def counter_report(counters: DataFrame) -> DataFrame:
    """Stored counters per game prefix: how many, and what they total."""
    return counters.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_counters"), F.count_distinct("session_id").alias("n_sessions"),
        F.count_distinct("player_id").alias("n_players"), F.sum("total_events").cast("bigint").alias("total_events"),
        F.max("last_seen_ms").alias("last_seen_ms"))


def allowlist_hygiene(allow_members: DataFrame, blocked: DataFrame) -> DataFrame:
    """Every distinct raw member: copies, the player it names, validity, and
    whether that player is blocked anyway."""
    members = allow_members.groupBy("member").agg(F.count(F.lit(1)).alias("n_copies")) \
        .withColumn("player_id", member_player_id(F.col("member")))
    blocked_ids = blocked.select("player_id").distinct().withColumn("_blocked", F.lit(True))
    return (members.join(blocked_ids, "player_id", "left")
            .select("member", "n_copies", "player_id", F.col("player_id").isNotNull().alias("valid"),
                    F.coalesce(F.col("_blocked"), F.lit(False)).alias("is_blocked")))


def dedup_events(events: DataFrame) -> DataFrame:
    """Keep each producer message (msg_index) once, as first received.

    Ties on ingest time are the same message. The earliest copy is found by
    an aggregation (combined map-side) rather than a window, so a message
    redelivered many times never gathers in one sorted partition."""
    cols = events.columns
    payload = F.struct(*[F.col(c) for c in cols if c not in ("msg_index", "ingest_ts")])
    firsts = events.groupBy("msg_index").agg(F.min(F.struct(F.col("ingest_ts"), payload.alias("p"))).alias("_f"))
    flat = {c: F.col(f"_f.p.{c}") for c in cols if c not in ("msg_index", "ingest_ts")}
    flat["msg_index"] = F.col("msg_index")
    flat["ingest_ts"] = F.col("_f.ingest_ts")
    return firsts.select(*[flat[c].alias(c) for c in cols])


def chat_word_hits(events: DataFrame, words: DataFrame, pattern_words: int = DEFAULTS.pattern_words) -> DataFrame:
    """How many chat messages (and distinct players) contain each vocabulary
    word as a literal, case-sensitive substring; every word gets a row.

    Messages without any word are passed over by one pattern. The others keep
    the words they contain with a higher-order ``filter`` over the vocabulary:
    one pass, no join, whole messages. A vocabulary of more than
    ``pattern_words`` is joined to the messages instead."""
    vocab = load_vocabulary(words)
    chat = events.where(F.col("action_type") == CHAT)
    if phrases.is_long(vocab, pattern_words):
        text = F.col("mes_content").alias("text")
        matches = phrases.phrase_matches(chat.select(text), vocab.withColumnRenamed("word", "phrase"))
        hits = chat.select("player_id", text).join(matches, "text").withColumnRenamed("phrase", "word")
    else:
        listed = [r["word"] for r in vocab.collect()]
        chat = chat.where(contains_any(F.col("mes_content"), literal_alternation(listed)))
        found = F.filter(F.array(*[F.lit(w) for w in listed]).cast("array<string>"), lambda w: F.instr(F.col("mes_content"), w) > 0)
        hits = chat.select("player_id", F.explode(found).alias("word"))
    counted = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n_messages"),
                                       F.count_distinct("player_id").alias("n_players"))
    return (vocab.join(counted, "word", "left")
            .select("word", F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
                    F.coalesce("n_players", F.lit(0)).cast("bigint").alias("n_players")))


def blocking_impact(events: DataFrame, merged_blocklist: DataFrame) -> DataFrame:
    """Per blocked player: its events, those removed from the block's start
    on, and those removed by dropping the player entirely."""
    ev = events.select("player_id", "ts_ms")
    joined = ev.join(sized_broadcast(merged_blocklist.select("player_id", "blocked_at")), "player_id", "inner")
    counted = joined.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(timestamp_of_ms("ts_ms") >= F.col("blocked_at")).alias("n_dropped_as_of"))
    return (merged_blocklist.select("player_id", "blocked_at").join(counted, "player_id", "left")
            .select("player_id", "blocked_at", F.coalesce("n_events", F.lit(0)).alias("n_events"),
                    F.coalesce("n_dropped_as_of", F.lit(0)).alias("n_dropped_as_of"),
                    F.coalesce("n_events", F.lit(0)).alias("n_dropped_snapshot")))


def reject_summary(rejects_with_arrival: DataFrame) -> DataFrame:
    """Quarantined records per reason and arrival hour."""
    return (rejects_with_arrival.groupBy("reason", F.date_trunc("hour", "arrival_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rejects")))


def missing_ranges(events: DataFrame, bucket: int = 1_000_000) -> DataFrame:
    """Each unbroken range of sequence numbers that never arrived, with the event times around it.

    Numbers are compared with their predecessor inside buckets, and buckets
    through one row each, so a range may be of any length."""
    numbers = events.groupBy("msg_index").agg(F.max("ts_ms").alias("latest"), F.min("ts_ms").alias("earliest"))
    after = with_previous(numbers, [], ["msg_index"], ["msg_index", "latest"], bucket, "msg_index")
    missing = F.col("msg_index") - F.col("prev.msg_index") - 1
    return after.where(missing > 0).select(
        (F.col("prev.msg_index") + 1).alias("first_missing"), (F.col("msg_index") - 1).alias("last_missing"),
        missing.alias("n_missing"), F.col("prev.latest").alias("ts_before_ms"), F.col("earliest").alias("ts_after_ms"))
