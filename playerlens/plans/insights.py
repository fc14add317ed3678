"""Reports for support, shop and operations staff.

Like :mod:`playerlens.plans.reports`: read-only functions of a session and a
table folder, with SQL beside them where SQL can state the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from playerlens.config import ATTACK_MONSTER, ATTACK_PLAYER, BUY_ITEM, CHAT, DEFAULTS, IDLE
from playerlens.functions.text import trim_white
from playerlens.functions.time import day_of_ms, timestamp_of_ms
from playerlens.operators import audit, behavior, coplayers, floods, moderation, phrases, records
from playerlens.operators.joins import sized_broadcast
from playerlens.plans.jobs import FLOOD_BLOCK_JOB_SQL, Run
from playerlens.plans.reports import LOAD_ALLOWLIST_SQL
from playerlens.session import use_utc
from playerlens.sources import tables
from playerlens.sources.lists import load_allowlist, load_blocklist
from playerlens.sources.sinks import append_new

RETENTION_COHORTS_SQL = """
with days as (select distinct game_id, player_id, cast(make_timestamp(ts_ms * 1000) as date) as day from game_events),
cohorts as (select game_id, player_id, min(day) as cohort_day from days group by all),
sizes as (select game_id, cohort_day, count(*) as cohort_size from cohorts group by all)
select game_id, cohort_day, cast(day - cohort_day as integer) as day_number, any_value(cohort_size) as cohort_size,
       count(*) as n_active, count(*) / any_value(cohort_size) as retention
from days join cohorts using (game_id, player_id) join sizes using (game_id, cohort_day) group by all"""


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many of each day's new players come back on later days, per game."""
    use_utc(spark)
    days = tables.game_events(spark, base).select("game_id", "player_id", day_of_ms(F.col("ts_ms")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("game_id", "player_id"))
    active = (days.withColumn("cohort_day", first)
              .groupBy("game_id", "cohort_day", F.datediff("day", "cohort_day").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # Every new player is active on day 0. There is a row per pair of days, however many players.
    size = F.max(F.when(F.col("day_number") == 0, F.col("n_active"))).over(Window.partitionBy("game_id", "cohort_day"))
    return active.withColumn("cohort_size", size).select(
        "game_id", "cohort_day", "day_number", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def shop_revenue_daily(spark: SparkSession, base: str) -> DataFrame:
    """Units sold and revenue per day and item."""
    use_utc(spark)
    sales = records.unpack_record_sets(tables.record_sets(spark, base))
    whole = F.col("price").isNotNull() & F.col("qty").isNotNull()
    revenue = F.sum(F.when(whole, F.col("price") * F.col("qty")))
    return (sales.groupBy(F.to_date("bought_at").alias("day"), "item_id")
            .agg(F.count(F.lit(1)).alias("n_sales"), F.count_distinct("player_id").alias("n_buyers"),
                 F.count_if(~whole).alias("n_incomplete"),
                 F.coalesce(F.sum(F.when(whole, F.col("qty").cast("bigint"))), F.lit(0)).alias("units"),
                 F.coalesce(revenue, F.lit(0)).cast("decimal(38,2)").alias("revenue")))


def idle_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Back-to-back idle warnings merged, so that an idling player gets one warning."""
    run = Run(spark, base, "idle_episodes")
    alerts = run.save(moderation.detect_idle(run.clean_events, run.s.idle_threshold, run.s.window), "idle")
    key = ["game_id", "session_id", "player_id"]
    by_time = Window.partitionBy(*key).orderBy("window_start")
    begins = F.coalesce(F.lag("window_end").over(by_time) != F.col("window_start"), F.lit(True))
    numbered = alerts.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(by_time))
    last = F.max(F.struct("window_start", "last_role_id", "last_ts_ms")).alias("last")
    return (numbered.groupBy(*key, "episode")
            .agg(F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
                 F.count(F.lit(1)).alias("n_alerts"), F.sum("n_idle").alias("n_idle"), last)
            .select(*key, "episode_start", "episode_end", "n_alerts", "n_idle", "last.last_role_id", "last.last_ts_ms"))


REPEATED_CHAT_TEXTS_SQL = r"""
with chat as (
  select cast(make_timestamp(ts_ms * 1000) as date) as day, player_id, msg_index, game_id, session_id,
         trim(regexp_replace(lower(mes_content), '[ \t\r\n]+', ' ', 'g')) as text
  from game_events where action_type = 4 and mes_content is not null)
select day, player_id, text, count(distinct msg_index) as n_messages, count(distinct (game_id, session_id)) as n_sessions
from chat where text != '' group by all having count(distinct msg_index) >= 9"""


def repeated_chat_texts(spark: SparkSession, base: str, least: int = 9) -> DataFrame:
    """Players who send the same text over and over in a day."""
    use_utc(spark)
    chat = moderation.chat_events(tables.game_events(spark, base)).where("mes_content IS NOT NULL")
    text = F.trim(F.regexp_replace(F.lower("mes_content"), "[ \t\r\n]+", " "))
    return (chat.select(day_of_ms(F.col("ts_ms")).alias("day"), "player_id", text.alias("text"), "msg_index", "game_id", "session_id")
            .where("text != ''").groupBy("day", "player_id", "text")
            .agg(F.count_distinct("msg_index").alias("n_messages"), F.count_distinct("game_id", "session_id").alias("n_sessions"))
            .where(F.col("n_messages") >= least))


ERROR_SIGNATURES_SQL = r"""
select rpath, regexp_replace(split_part(content, chr(10), 1), '[0-9]+', '#', 'g') as signature, count(*) as n_lines,
       count(distinct rid) as n_requests, min(ts) as first_ts, max(ts) as last_ts
from service_logs where lower(regexp_replace(level, '^\s+|\s+$', '', 'g')) = 'error' group by all"""


def error_signatures(spark: SparkSession, base: str) -> DataFrame:
    """Error lines grouped into recurring faults: equal but for numbers and stack trace."""
    errors = tables.service_logs(spark, base).where(F.lower(trim_white(F.col("level"))) == "error")
    signature = F.regexp_replace(F.substring_index("content", "\n", 1), "[0-9]+", "#")
    return errors.groupBy("rpath", signature.alias("signature")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("rid").alias("n_requests"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def block_evidence(spark: SparkSession, base: str) -> DataFrame:
    """What each newly blocked player did in the window that caused the block."""
    run = Run(spark, base, "block_evidence")
    stored = load_blocklist(tables.blocklist(spark, base)).withColumnRenamed("blocked_at", "before")
    new = run.blocklist.join(stored, "player_id", "left").where("before IS NULL OR before > blocked_at")
    start = F.col("blocked_at") - F.expr(f"INTERVAL {DEFAULTS.window}")
    new = run.save(new.select("player_id", "blocked_at", start.alias("window_start")), "new_blocks")
    at = timestamp_of_ms("ts_ms")
    found = run.events.join(sized_broadcast(new), "player_id").where((at >= F.col("window_start")) & (at < F.col("blocked_at")))
    kinds = {"n_idle": IDLE, "n_player_attacks": ATTACK_PLAYER, "n_monster_attacks": ATTACK_MONSTER, "n_purchases": BUY_ITEM, "n_chat": CHAT}
    said = F.when((F.col("action_type") == CHAT) & F.col("mes_content").isNotNull(), F.struct("ts_ms", "msg_index", "mes_content"))
    return found.groupBy("player_id", "blocked_at", "window_start").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("msg_index").alias("n_messages"),
        *[F.count_if(F.col("action_type") == code).alias(name) for name, code in kinds.items()],
        F.sort_array(F.collect_set("game_id")).alias("game_ids"),
        F.transform(F.sort_array(F.collect_list(said)), lambda s: s["mes_content"]).alias("chat"))


def player_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """One written profile per player: newest account record, play history and moderation state."""
    run = Run(spark, base, "player_profile")
    accounts = records.normalize_records(tables.loose_records(spark, base)).where("player_id IS NOT NULL")
    newest = F.max(F.struct("created_at", "record_id", "nickname", "level", "balance", "vip")).alias("account")
    accounts = accounts.groupBy("player_id").agg(newest)
    played = run.events.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
    roles = behavior.role_playtime(run.events).groupBy("player_id", "role_id").agg(F.sum("playtime_ms").alias("ms"))
    # All time is credited to some role, so roles give the total as well.
    roles = roles.groupBy("player_id").agg(
        F.sum("ms").alias("playtime_ms"), F.max(F.struct("ms", (-F.col("role_id")).alias("role"))).alias("top"))
    exempt = load_allowlist(tables.allowlist(spark, base)).withColumn("is_exempt", F.lit(True))
    joined = accounts
    for part in (played, run.blocklist):
        joined = joined.join(part, "player_id", "full")
    joined = joined.join(roles, "player_id", "left").join(exempt, "player_id", "left")
    zero = F.lit(0).cast("bigint")
    return run.save(joined.select(
        "player_id", "account.nickname", "account.level", "account.balance", "account.vip",
        F.coalesce("n_events", zero).alias("n_events"), "first_ts_ms", "last_ts_ms", F.coalesce("playtime_ms", zero).alias("playtime_ms"),
        (-F.col("top.role")).alias("top_role_id"), "blocked_at", F.coalesce("is_exempt", F.lit(False)).alias("is_exempt")), "profiles")


def blocklist_history(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Every block that detection added, second by second of arrival, with the window that caused it.

    The table ``history`` in ``state`` takes each block once, however often the job runs."""
    run = Run(spark, base, "blocklist_history")
    window = F.window(timestamp_of_ms("ts_ms"), run.s.window)
    arrived = run.events.select("player_id", window.alias("window"), F.date_trunc("second", "ingest_ts").alias("batch_start"))
    # Few windows have enough events; only theirs are put in order.
    busy = run.save(arrived.groupBy("player_id", "window").count().where(F.col("count") >= run.s.flood_threshold).drop("count"), "busy")
    arrived = arrived.join(sized_broadcast(busy), ["player_id", "window"], "left_semi")
    # A window offends in the second that brings the event which reaches the threshold.
    by_arrival = Window.partitionBy("player_id", "window").orderBy("batch_start")
    offending = arrived.withColumn("n", F.row_number().over(by_arrival)).where(F.col("n") == run.s.flood_threshold)
    offending = moderation.exempt_allowlisted(offending, load_allowlist(tables.allowlist(spark, base)))
    found = offending.groupBy("batch_start", "player_id").agg(F.min("window").alias("window"))
    stored = load_blocklist(tables.blocklist(spark, base)).withColumnRenamed("blocked_at", "stored")
    before = Window.partitionBy("player_id").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    found = found.join(stored, "player_id", "left").withColumn("replaced_at", F.least("stored", F.min("window.end").over(before)))
    added = found.where("replaced_at IS NULL OR window.end < replaced_at")
    added = run.save(added.select(
        "batch_start", "player_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("blocked_at"),
        "replaced_at", (F.col("batch_start") + F.expr("INTERVAL 1 SECOND")).alias("effective_at")), "found")
    append_new(added, f"{state or run.dir}/history", "batch_start", "player_id")
    return added


def live_block_latency(spark: SparkSession, base: str, wait: str = "0 seconds") -> DataFrame:
    """Per blocked player, how many events passed before live cleaning first dropped one."""
    run = Run(spark, base, "live_block_latency")
    stored = load_blocklist(tables.blocklist(spark, base)).withColumnRenamed("blocked_at", "stored")
    # Each block of a player starts earlier than the one before it, so a player has few.
    added = blocklist_history(spark, base).groupBy("player_id").agg(F.collect_list(F.struct("effective_at", "blocked_at")).alias("added"))
    blocks = run.save(run.blocklist.join(stored, "player_id", "left").join(added, "player_id", "left"), "blocks")
    batch, at = F.date_trunc("second", "ingest_ts"), timestamp_of_ms("ts_ms")
    acting = F.filter("added", lambda b: b["effective_at"] + F.expr(f"INTERVAL {wait}") <= batch)
    start = F.least("stored", F.array_min(F.transform(acting, lambda b: b["blocked_at"])))
    batches = (run.events.select("player_id", "ts_ms", "ingest_ts").join(sized_broadcast(blocks), "player_id")
               .groupBy("player_id", batch.alias("batch"))
               .agg(F.count_if(at >= F.col("blocked_at")).alias("n"), F.coalesce(F.max(at >= start), F.lit(False)).alias("drops")))
    batches = run.save(batches, "batches")
    first = batches.where("drops").groupBy("player_id").agg(F.min("batch").alias("first_drop_at"))
    passed = batches.join(first, "player_id", "left").where("first_drop_at IS NULL OR batch < first_drop_at")
    passed = passed.groupBy("player_id").agg(F.sum("n").alias("n"))
    return (run.blocklist.join(first, "player_id", "left").join(passed, "player_id", "left")
            .select("player_id", "blocked_at", "first_drop_at", F.coalesce("n", F.lit(0)).alias("n_passed")))


FLOOD_EPISODES_SQL = """
with counts as (select player_id, ts_ms, count(*) as n from game_events group by all),
ahead as (
  select *, sum(n) over (partition by player_id order by ts_ms range between current row and 2999 following) >= 9 as dense
  from counts),
spans as (
  select *, min(case when dense then ts_ms end)
    over (partition by player_id order by ts_ms range between 2999 preceding and current row) as first from ahead),
floods as (
  select *, max(case when first = ts_ms then ts_ms end) over (partition by player_id order by ts_ms) as flood
  from spans where first is not null)
select player_id, make_timestamp(flood * 1000) as flood_start, make_timestamp(max(ts_ms) * 1000) as flood_end,
       sum(n) as n_events
from floods group by player_id, flood"""


def flood_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Every flood of at least 9 events within 3 seconds, wherever it starts."""
    use_utc(spark)
    return floods.flood_episodes(tables.game_events(spark, base))


MISSING_MESSAGE_RANGES_SQL = """
with numbers as (select msg_index, max(ts_ms) as latest, min(ts_ms) as earliest from game_events group by msg_index),
steps as (select *, lag(msg_index) over (order by msg_index) as before, lag(latest) over (order by msg_index) as ts_before_ms
          from numbers)
select before + 1 as first_missing, msg_index - 1 as last_missing, msg_index - before - 1 as n_missing, ts_before_ms,
       earliest as ts_after_ms
from steps where msg_index - before > 1"""


def missing_message_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Ranges of producer sequence numbers that never arrived, to ask for them again."""
    return audit.missing_ranges(tables.game_events(spark, base))


FREQUENT_COPLAYERS_SQL = """
with seen as (select distinct game_id, session_id, player_id from game_events),
pairs as (select a.player_id, b.player_id as coplayer_id, count(*) as n_shared
          from seen a join seen b using (game_id, session_id) where a.player_id <> b.player_id group by all)
select player_id, row_number() over (partition by player_id order by n_shared desc, coplayer_id) as rank, coplayer_id, n_shared
from pairs qualify rank <= 5"""


def frequent_coplayers(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The players with whom each player shared most sessions."""
    run = Run(spark, base, "frequent_coplayers")
    seen = run.save(run.events.select(*coplayers.SESSION, "player_id").distinct(), "seen")
    return coplayers.frequent_coplayers(seen, k)


BLOCKED_TEXT_MATCHES_SQL = f"""
with blocked as ({FLOOD_BLOCK_JOB_SQL}),
chat as (
  select player_id, msg_index, ts_ms, trim(regexp_replace(lower(mes_content), '[ \\t\\r\\n]+', ' ', 'g')) as text
  from game_events where action_type = 4 and mes_content is not null),
phrases as (select distinct text as phrase from chat where length(text) >= 16 and player_id in (select player_id from blocked))
select player_id, phrase, count(distinct msg_index) as n_messages, min(ts_ms) as first_ts_ms
from chat join phrases on contains(text, phrase) where player_id not in (select player_id from blocked) group by all"""


def blocked_text_matches(spark: SparkSession, base: str, least_chars: int = 16) -> DataFrame:
    """Players whose chat repeats a text of a blocked player, perhaps the same advertiser under a new account."""
    run = Run(spark, base, "blocked_text_matches")
    text = F.trim(F.regexp_replace(F.lower("mes_content"), "[ \t\r\n]+", " ")).alias("text")
    chat = moderation.chat_events(run.events).select("player_id", "msg_index", "ts_ms", text)
    blocked = sized_broadcast(run.blocklist.select("player_id"))
    written = chat.join(blocked, "player_id", "left_semi").where(F.char_length("text") >= least_chars)
    others = chat.join(blocked, "player_id", "left_anti")
    matches = phrases.phrase_matches(others.select("text"), written.select(F.col("text").alias("phrase")))
    return (others.join(matches, "text").groupBy("player_id", "phrase")
            .agg(F.count_distinct("msg_index").alias("n_messages"), F.min("ts_ms").alias("first_ts_ms")))


FLOOD_RULE_COMPARISON_SQL = f"""
with lengths as (select unnest([1, 3, 10, 60])::integer as window_seconds),
rules as (select * from lengths, (select unnest([5, 9, 20, 50, 100])::integer as threshold)),
allowed as ({LOAD_ALLOWLIST_SQL}),
windows as (
  select window_seconds, player_id, ts_ms // (window_seconds * 1000) as w, count(*) as n
  from game_events, lengths group by all)
select r.window_seconds, r.threshold, count(w.n) as n_hits, coalesce(sum(w.n), 0) as n_events,
       count(distinct w.player_id) as n_players, count(distinct a.player_id) as n_exempt
from rules r left join windows w on w.window_seconds = r.window_seconds and w.n >= r.threshold
left join allowed a on a.player_id = w.player_id group by all"""


def flood_rule_comparison(spark: SparkSession, base: str, seconds: tuple[int, ...] = (1, 3, 10, 60),
                          thresholds: tuple[int, ...] = (5, 9, 20, 50, 100)) -> DataFrame:
    """Whom flood rules of other window lengths and thresholds would catch, before the live rule changes."""
    use_utc(spark)
    return floods.compare_rules(tables.game_events(spark, base), load_allowlist(tables.allowlist(spark, base)), list(seconds), list(thresholds))
