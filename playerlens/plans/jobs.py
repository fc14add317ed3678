"""Batch jobs of the moderation and metrics pipeline.

Each job reads the stored tables, writes its outputs to a fresh run folder
under the cluster's shared checkpoint folder, and returns its main output
read back from storage. Stages hand over through written tables, so a lost
executor only recomputes the stage it was in.

Stage order (the same as in the streaming pipeline):

    events -> flood detection -> minus allowlist -> merged blocklist
    events -> minus blocked (from each block's start) -> clean events
    clean events -> masked chat | idle alerts | game/role metrics
    events -> activity counters
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from playerlens.config import DEFAULTS, Settings
from playerlens.functions.time import day_of_ms, timestamp_of_ms
from playerlens.operators import audit, counters, logs, metrics, moderation, phrases
from playerlens.operators.joins import sized_broadcast
from playerlens.schema import WIRE_FIELDS
from playerlens.session import prepare, shared_root
from playerlens.sources import sinks, tables
from playerlens.sources.lists import load_allowlist, load_blocklist, load_vocabulary, vocabulary_pattern
from playerlens.sources.versions import VersionedTable
from playerlens.sources.raw import accepted_events, distinct_records, parse_values, rejected_records


class Run:
    """One run of the pipeline over the tables in ``base``; intermediate
    results are written once and reused by the later stages."""

    def __init__(self, spark: SparkSession, base: str, job: str, settings: Settings = DEFAULTS,
                 events: DataFrame | None = None, counters_from_clean: bool = False,
                 state: str | None = None, run_id: str | None = None):
        self.spark, self.base, self.s = spark, base, settings
        self.dir = prepare(spark, job)
        self._events = events
        self.counters_from_clean = counters_from_clean
        self.state, self.run_id = state, run_id

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        return sinks.save(df, f"{self.dir}/{name}", partition_by)

    def update(self, name: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write ``change`` of a table. With a ``state`` folder the next run continues
        from it, and a repeated ``run_id`` changes nothing; else the given table stays."""
        first = lambda: getattr(tables, name)(self.spark, self.base)
        if self.state is None:
            return self.save(change(first()), name)
        return VersionedTable(self.spark, f"{self.state}/{name}", first).replace(change, self.run_id)

    @property
    def lifts(self) -> VersionedTable:
        """Lifted blocks with their former start and the arrival time up to which they were lifted."""
        schema = "player_id bigint, blocked_at timestamp, lifted_at timestamp"
        return VersionedTable(self.spark, f"{self.state or self.dir}/lifts", lambda: self.spark.createDataFrame([], schema))

    @property
    def events(self) -> DataFrame:
        return self._events if self._events is not None else tables.game_events(self.spark, self.base)

    @cached_property
    def offenders(self) -> DataFrame:
        return moderation.detect_flooding(self.events, self.s.flood_threshold, self.s.window)

    @cached_property
    def blocklist(self) -> DataFrame:
        """Stored blocks merged with the new, non-exempt offenders."""
        allowed = load_allowlist(tables.allowlist(self.spark, self.base))
        offenders = self.offenders
        if self.state is not None:  # windows from before a block was lifted don't count again
            lifts = self.lifts.read().groupBy("player_id").agg(F.max("lifted_at").alias("lifted_at"))
            offenders = (offenders.join(sized_broadcast(lifts), "player_id", "left")
                         .where("lifted_at IS NULL OR window_end > lifted_at").select(*offenders.columns))
        blocks = moderation.new_blocks(moderation.exempt_allowlisted(offenders, allowed,
                                                                     self.s.broadcast_row_limit))
        return self.update("blocklist", lambda stored: moderation.merge_blocklist(load_blocklist(stored), blocks))

    @cached_property
    def clean_events(self) -> DataFrame:
        """Events minus blocked players from each block's start. Not written
        unless asked for: later stages recompute it with a broadcast anti
        join, which is cheaper than storing a second copy of the events."""
        return moderation.drop_blocked(self.events, self.blocklist, "as_of", self.s.broadcast_row_limit)

    @cached_property
    def stored_clean_events(self) -> DataFrame:
        return self.save(self.clean_events, "clean_events")

    @property
    def masked_chat(self) -> DataFrame:
        words, chat = tables.vocabulary(self.spark, self.base), moderation.chat_events(self.clean_events)
        if phrases.is_long(words, self.s.pattern_words):
            return phrases.mask_phrases(chat, load_vocabulary(words).withColumnRenamed("word", "phrase"), self.s.mask)
        return moderation.mask_chat(chat, vocabulary_pattern(words), self.s.mask)

    @cached_property
    def chat(self) -> DataFrame:
        return self.save(self.masked_chat, "gateway")

    @cached_property
    def alerts(self) -> DataFrame:
        idle = moderation.detect_idle(self.clean_events, self.s.idle_threshold, self.s.window)
        return self.save(moderation.render_alerts(idle, self.s.alert_subject, self.s.alert_template), "outbox")

    @cached_property
    def online_after_blocking(self) -> DataFrame:
        return metrics.online_players(self.clean_events, self.s.window)

    @cached_property
    def game_target(self) -> DataFrame:
        counted = metrics.metric_rows(self.clean_events, self.s.window)
        return self.update("game_target", lambda stored: metrics.add_metrics(stored, counted))

    @cached_property
    def activity_counters(self) -> DataFrame:
        new = counters.running_activity(self.clean_events if self.counters_from_clean else self.events)
        return self.update("activity_counters", lambda stored: counters.merge_counters(stored, new, "overwrite"))


def flood_block_job(spark: SparkSession, base: str, **kept: str) -> DataFrame:
    """Find flooders in 3-second windows, exempt allowlisted players, and
    merge the rest into the persistent blocklist (idempotent, never removes).

    ``kept`` is, here and below, the ``state`` folder and ``run_id`` of ``Run``."""
    return Run(spark, base, "flood_block", **kept).blocklist


def lift_blocks_job(spark: SparkSession, base: str, players: DataFrame | None = None, **kept: str) -> DataFrame:
    """Lift the blocks of ``players`` (default: the allowlisted) and give back
    the events that the blocks had removed. Windows of the past don't block the
    players again.

    With a ``state`` folder the events are added to its ``clean_events`` table."""
    run = Run(spark, base, "lift_blocks", **kept)
    players = load_allowlist(tables.allowlist(spark, base)) if players is None else players.select("player_id").distinct()
    players = run.save(players, "players")
    lifted = []

    def lift(stored: DataFrame) -> DataFrame:
        lifted.append(run.save(stored.join(sized_broadcast(players), "player_id", "left_semi"), "lifted"))
        now = run.events.agg(F.max("ingest_ts")).first()[0]
        run.lifts.replace(lambda before: before.unionByName(lifted[0].withColumn("lifted_at", F.lit(now).cast("timestamp"))), run.run_id)
        return stored.join(sized_broadcast(players), "player_id", "left_anti")

    run.update("blocklist", lift)
    if not lifted:  # this run was applied before
        return run.events.limit(0)
    starts = load_blocklist(lifted[0])
    removed = run.events.join(sized_broadcast(starts), "player_id").where(timestamp_of_ms("ts_ms") >= F.col("blocked_at"))
    removed = run.save(removed.select(*run.events.columns), "returned_events")
    if run.state is not None:  # the lasting table of clean events
        removed.write.mode("append").parquet(f"{run.state}/clean_events")
    return removed


def clean_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Drop blocked players' events from each block's start, using the
    blocklist merged with this run's detections."""
    return Run(spark, base, "clean_events").stored_clean_events


def online_players_after_blocking(spark: SparkSession, base: str) -> DataFrame:
    """Online players per game and 3-second window once flooders are blocked."""
    return Run(spark, base, "online_after_blocking").online_after_blocking


def chat_moderation_job(spark: SparkSession, base: str) -> DataFrame:
    """Mask vocabulary words in unblocked players' chat and forward every
    chat event, masked or not."""
    return Run(spark, base, "chat_moderation").chat


def idle_alert_job(spark: SparkSession, base: str, outbox: str | None = None) -> DataFrame:
    """One templated warning per idle detection. Alerts are appended to the
    outbox (by default ``<shared folder>/playerlens/outbox``) only if their
    ``alert_id`` is not there yet, so reruns never send a warning twice.
    Returns this run's alerts."""
    run = Run(spark, base, "idle_alert")
    sinks.append_new(run.alerts, outbox or f"{shared_root(spark)}/playerlens/outbox", "alert_id")
    return run.alerts


def game_metrics_job(spark: SparkSession, base: str, **kept: str) -> DataFrame:
    """Online players per game and sessions per role, added into the metric table."""
    return Run(spark, base, "game_metrics", **kept).game_target


def activity_counter_job(spark: SparkSession, base: str, **kept: str) -> DataFrame:
    """Running totals per game, session and player, overwriting stored counters."""
    return Run(spark, base, "activity_counters", **kept).activity_counters


def _merge_counters(spark: SparkSession, base: str, mode: str, **kept: str) -> DataFrame:
    run = Run(spark, base, f"counters_{mode}", **kept)
    new = counters.running_activity(run.events)
    return run.update("activity_counters", lambda stored: counters.merge_counters(stored, new, mode))


def merge_counters_add(spark: SparkSession, base: str, **kept: str) -> DataFrame:
    """Add this run's totals onto the stored counters."""
    return _merge_counters(spark, base, "add", **kept)


def merge_counters_if_absent(spark: SparkSession, base: str, **kept: str) -> DataFrame:
    """Insert totals only for keys not stored yet."""
    return _merge_counters(spark, base, "if_absent", **kept)


def prune_state(spark: SparkSession, base: str, as_of: str = "2024-05-13 00:00:00",
                removals: DataFrame | list[tuple] | None = None, **kept: str) -> DataFrame:
    """Retention: drop expired counters and those under removed key prefixes;
    the kept rows replace the table."""
    run = Run(spark, base, "prune_state", **kept)
    return run.update("activity_counters", lambda stored: counters.prune_state(stored, as_of, removals))


def metrics_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Fold repeated metric keys into one row each, into a new location."""
    run = Run(spark, base, "metrics_compaction")
    return run.save(metrics.fold_metrics(tables.game_target(spark, base)), "game_target")


def dedup_events(spark: SparkSession, base: str) -> DataFrame:
    """Keep each producer message once, as first received."""
    run = Run(spark, base, "dedup_events")
    return run.save(audit.dedup_events(run.events), "game_events")


def _ingest(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    run = Run(spark, base, "ingest")
    # Parsed and written once, in two parts; arrival time becomes ingest time.
    parsed = parse_values(distinct_records(tables.raw_messages(spark, base))) \
        .withColumn("ingest_ts", F.col("arrival_ts")).withColumn("usable", F.col("reason").isNull().cast("int"))
    stored = run.save(parsed, "records", ["usable"])
    return accepted_events(stored.where("usable = 1"), extra=["ingest_ts"]), rejected_records(stored.where("usable = 0"))


def ingest_raw_messages_batch(spark: SparkSession, base: str) -> DataFrame:
    """Parse raw Kafka records into typed events (batch backfill); rejects
    are written beside them."""
    return _ingest(spark, base)[0].drop("ingest_ts")


def split_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Raw records that cannot become events, each with its reason."""
    return _ingest(spark, base)[1]


RECORD_KEY = ["kafka_partition", "kafka_offset"]


def replay_rejects_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Repair quarantined records whose producer fault is known and ingest them
    after all; the others stay in quarantine, unchanged.

    The tables ``events`` and ``quarantine`` in ``state`` take each record once, however often the job runs."""
    run = Run(spark, base, "replay_rejects")
    parsed = parse_values(_ingest(spark, base)[1].withColumnRenamed("reason", "first_reason"), repair=True).withColumn("usable", F.col("reason").isNull().cast("int"))
    parsed = run.save(parsed, "replayed", ["usable"])
    repaired = accepted_events(parsed.where("usable = 1"))
    sinks.append_new(repaired, f"{state or run.dir}/events", *RECORD_KEY)
    still_bad = parsed.where("usable = 0").select(*RECORD_KEY, "value", F.col("first_reason").alias("reason"))
    sinks.append_new(still_bad, f"{state or run.dir}/quarantine", *RECORD_KEY)
    return repaired


def blocking_impact(spark: SparkSession, base: str) -> DataFrame:
    """Per blocked player: events removed from the block's start vs all."""
    run = Run(spark, base, "blocking_impact")
    return audit.blocking_impact(run.events, run.blocklist)


def moderation_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """One line per day: events, flood windows, new blocks, dropped events,
    chat forwarded and masked, idle alerts."""
    run = Run(spark, base, "moderation_summary")
    # Offenders feed both the blocklist and the per-day counts: store them once.
    run.offenders = run.save(run.offenders, "offenders")
    ev_day = day_of_ms(F.col("ts_ms"))

    def per_day(df: DataFrame, day, name: str, cond=None) -> DataFrame:
        counted = F.count(F.lit(1)) if cond is None else F.count_if(cond)
        return df.groupBy(day.alias("day")).agg(counted.alias(name))

    # One pass over the events gives each day's total and dropped rows.
    blocked = sized_broadcast(run.blocklist.select("player_id", "blocked_at"), run.s.broadcast_row_limit)
    flagged = run.events.select("player_id", "ts_ms").join(blocked, "player_id", "left")
    dropped = F.col("blocked_at").isNotNull() & (timestamp_of_ms("ts_ms") >= F.col("blocked_at"))
    days = flagged.groupBy(ev_day.alias("day")).agg(F.count(F.lit(1)).alias("n_events"),
                                                    F.count_if(dropped).alias("n_dropped"))
    parts = [
        per_day(run.offenders, F.to_date("window_start"), "n_flood_windows"),
        per_day(run.blocklist, F.to_date("blocked_at"), "n_new_blocks"),
        run.masked_chat.groupBy(ev_day.alias("day")).agg(F.count(F.lit(1)).alias("n_chat"), F.count_if("was_masked").alias("n_masked")),
        per_day(run.alerts, F.to_date("window_start"), "n_idle_alerts"),
    ]
    out = days
    for p in parts:
        out = out.join(p, "day", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "day", "n_events",
        F.coalesce("n_flood_windows", zero).alias("n_flood_windows"),
        F.coalesce("n_new_blocks", zero).alias("n_new_blocks"),
        "n_dropped",
        F.coalesce("n_chat", zero).alias("n_chat"), F.coalesce("n_masked", zero).alias("n_masked"),
        F.coalesce("n_idle_alerts", zero).alias("n_idle_alerts"))


ARCHIVE_PARTS = 4


def log_archive_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive service log lines as text filed by day and category; framework
    categories are dropped, rows lacking catalog or time set aside."""
    run = Run(spark, base, "log_archive")
    archived, set_aside = logs.archive_lines(tables.service_logs(spark, base))
    # A day and category is written by a few tasks, so the archive has few files.
    spread = archived.repartition("day", "catalog", F.pmod(F.xxhash64("line"), F.lit(ARCHIVE_PARTS)))
    sinks.write_text(spread, f"{run.dir}/archive", ["day", "catalog"])
    run.save(set_aside, "set_aside")
    return archived


def encode_events(events: DataFrame) -> DataFrame:
    """Events as keyed JSON messages in the producer's wire format; a null
    column's field is omitted."""
    payload = F.struct(*[F.col(col).alias(wire) for wire, col in WIRE_FIELDS])
    return events.select(F.col("msg_key").alias("kafka_key"), F.to_json(payload).alias("value"))


def event_publish_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish game events as keyed JSON messages to a text folder."""
    run = Run(spark, base, "event_publish")
    messages = encode_events(run.events)
    messages.write.json(f"{run.dir}/topic")
    return spark.read.schema(messages.schema).json(f"{run.dir}/topic")


def game_stats_job(spark: SparkSession, base: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The whole job from raw Kafka records, run as one batch: parse, block
    flooders, mask chat, alert idlers, count players and roles, keep
    totals. Returns the final metric table."""
    accepted, _rejected = _ingest(spark, base)
    events = accepted.drop("kafka_partition", "kafka_offset", "event_time")
    run = Run(spark, base, "game_stats", settings, events=events, counters_from_clean=True)
    for sink in ("stored_clean_events", "chat", "alerts", "activity_counters"):
        getattr(run, sink)  # each sink is written once
    return run.game_target


# SQL statements (DuckDB dialect, views named like the tables) of the jobs
# whose outputs plain SQL can state; the test suite compares them.
_MEMBER_ID = ("case when regexp_matches(trim(member, ' \t'), '^[+-]?[0-9]+$') "
              "then try_cast(trim(member, ' \t') as bigint) end")
_MERGED_BLOCKLIST = f"""
flood as (
  select player_id, make_timestamp((ts_ms - ts_ms % 3000 + 3000) * 1000) as window_end
  from game_events group by player_id, ts_ms - ts_ms % 3000 having count(*) >= 9),
allowed as (select distinct {_MEMBER_ID} as player_id from allowlist where {_MEMBER_ID} is not null),
merged as (
  select player_id, min(blocked_at) as blocked_at from (
    select player_id, timezone('UTC', blocked_at) as blocked_at from blocklist
    union all
    select player_id, window_end from flood where player_id not in (select player_id from allowed))
  group by player_id),
clean as (
  select e.* replace (timezone('UTC', e.ingest_ts) as ingest_ts) from game_events e left join merged m using (player_id)
  where m.blocked_at is null or make_timestamp(e.ts_ms * 1000) < m.blocked_at)"""

FLOOD_BLOCK_JOB_SQL = f"with {_MERGED_BLOCKLIST} select player_id, blocked_at from merged"

CLEAN_EVENTS_JOB_SQL = f"with {_MERGED_BLOCKLIST} select * from clean"

ONLINE_PLAYERS_AFTER_BLOCKING_SQL = f"""
with {_MERGED_BLOCKLIST}
select make_timestamp((ts_ms - ts_ms % 3000) * 1000) as window_start,
       make_timestamp((ts_ms - ts_ms % 3000 + 3000) * 1000) as window_end, game_id,
       count(distinct (session_id, player_id)) as online_number
from clean group by all"""

IDLE_ALERT_JOB_SQL = f"""
with {_MERGED_BLOCKLIST},
idle as (
  select ts_ms - ts_ms % 3000 as start_ms, game_id, session_id, player_id, count(*) as n_idle,
         arg_max(role_id, (ts_ms, msg_index, -role_id)) as last_role_id, max(ts_ms) as last_ts_ms
  from clean where action_type = 0 group by all having count(*) >= 4)
select sha256(concat_ws('/', cast(start_ms as varchar), cast(game_id as varchar), cast(session_id as varchar),
                        cast(player_id as varchar))) as alert_id,
       make_timestamp(start_ms * 1000) as window_start, make_timestamp((start_ms + 3000) * 1000) as window_end,
       game_id, session_id, player_id, n_idle, last_role_id, last_ts_ms, 'Idle warning' as subject,
       'Player ' || player_id || ': at ' || strftime(make_timestamp(last_ts_ms * 1000), '%Y-%m-%d %H:%M:%S')
         || ' in game ' || game_id || ' your role ' || last_role_id || ' was idle.' as body
from idle"""

GAME_METRICS_JOB_SQL = f"""
with {_MERGED_BLOCKLIST},
fresh as (
  select cast(game_id as bigint) as entry_id, 1 as target_type, count(distinct (session_id, player_id)) as n,
         ts_ms - ts_ms % 3000 + 3000 as now_time
  from clean group by game_id, ts_ms - ts_ms % 3000
  union all
  select role_id, 2, count(distinct (game_id, session_id)), ts_ms - ts_ms % 3000 + 3000
  from clean group by role_id, ts_ms - ts_ms % 3000),
tagged as (
  select entry_id, target_type, online_number as n, now_time, params, false as is_new from game_target
  union all
  select entry_id, target_type, n, now_time, '' as params, true from fresh)
select entry_id, target_type, sum(n) as online_number, now_time,
       case when bool_or(is_new) then '' else max(params) filter (where not is_new) end as params
from tagged group by entry_id, target_type, now_time"""

_NEW_TOTALS = """
fresh as (select game_id, session_id, player_id, count(*) as total_events, max(ts_ms) as last_seen_ms
          from game_events group by all)"""

ACTIVITY_COUNTER_JOB_SQL = f"""
with {_NEW_TOTALS}
select game_id, session_id, player_id, total_events, last_seen_ms, cast(null as timestamp) as expires_at from fresh
union all
select game_id, session_id, player_id, total_events, last_seen_ms, timezone('UTC', expires_at)
from activity_counters a
where not exists (select 1 from fresh f where f.game_id = a.game_id and f.session_id = a.session_id
                  and f.player_id = a.player_id)"""

MERGE_COUNTERS_ADD_SQL = f"""
with {_NEW_TOTALS}
select coalesce(a.game_id, f.game_id) as game_id, coalesce(a.session_id, f.session_id) as session_id,
       coalesce(a.player_id, f.player_id) as player_id,
       coalesce(a.total_events, 0) + coalesce(f.total_events, 0) as total_events,
       greatest(a.last_seen_ms, f.last_seen_ms) as last_seen_ms, timezone('UTC', a.expires_at) as expires_at
from activity_counters a full outer join fresh f
  on a.game_id = f.game_id and a.session_id = f.session_id and a.player_id = f.player_id"""

MERGE_COUNTERS_IF_ABSENT_SQL = f"""
with {_NEW_TOTALS}
select game_id, session_id, player_id, total_events, last_seen_ms, timezone('UTC', expires_at) as expires_at
from activity_counters
union all
select game_id, session_id, player_id, total_events, last_seen_ms, cast(null as timestamp) from fresh f
where not exists (select 1 from activity_counters a where f.game_id = a.game_id and f.session_id = a.session_id
                  and f.player_id = a.player_id)"""

PRUNE_STATE_SQL = """
select game_id, session_id, player_id, total_events, last_seen_ms, timezone('UTC', expires_at) as expires_at
from activity_counters where expires_at is null or expires_at > timestamptz '2024-05-13 00:00:00+00'"""

METRICS_COMPACTION_SQL = """
select entry_id, target_type, sum(online_number) as online_number, now_time
from game_target group by all"""

BLOCKING_IMPACT_SQL = f"""
with {_MERGED_BLOCKLIST}
select m.player_id, m.blocked_at, count(e.player_id) as n_events,
       count(e.player_id) filter (where make_timestamp(e.ts_ms * 1000) >= m.blocked_at) as n_dropped_as_of,
       count(e.player_id) as n_dropped_snapshot
from merged m left join game_events e using (player_id) group by m.player_id, m.blocked_at"""

LOG_ARCHIVE_JOB_SQL = """
select strftime(make_timestamp(ts * 1000), '%Y%m%d') as day, catalog,
       strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S') || ',' || lpad(cast(ts % 1000 as varchar), 3, '0')
         || ' ' || rid || ' [' || rpath || ':' || coalesce(cast(rline as varchar), '') || '] '
         || coalesce(level, '') || ' ' || content as line
from service_logs where catalog is not null and ts is not null and not starts_with(catalog, 'framework')"""

# Words escaped for RE2 (ASCII punctuation only), longest first.
CHAT_MODERATION_JOB_SQL = f"""
with {_MERGED_BLOCKLIST},
words as (select distinct word from vocabulary where word is not null and word <> ''),
pattern as (
  select string_agg(regexp_replace(word, '([!-/:-@\\[-`{{-~])', '\\\\\\1', 'g'), '|'
                    order by length(word) desc, word) as p from words)
select c.* exclude (mes_content),
       case when p is null then mes_content else regexp_replace(mes_content, p, '***', 'g') end as mes_content,
       coalesce(p is not null and regexp_matches(mes_content, p), false) as was_masked
from clean c, pattern where action_type = 4"""

MODERATION_DAILY_SUMMARY_SQL = f"""
with {_MERGED_BLOCKLIST},
words as (select distinct word from vocabulary where word is not null and word <> ''),
pattern as (
  select string_agg(regexp_replace(word, '([!-/:-@\\[-`{{-~])', '\\\\\\1', 'g'), '|'
                    order by length(word) desc, word) as p from words),
days as (select cast(make_timestamp(ts_ms * 1000) as date) as day, count(*) as n_events from game_events group by 1),
kept as (select cast(make_timestamp(ts_ms * 1000) as date) as day, count(*) as n from clean group by 1),
floods as (select cast(window_end - interval 3 second as date) as day, count(*) as n from (
             select player_id, make_timestamp((ts_ms - ts_ms % 3000 + 3000) * 1000) as window_end
             from game_events group by player_id, ts_ms - ts_ms % 3000 having count(*) >= 9) group by 1),
blocks as (select cast(blocked_at as date) as day, count(*) as n from merged group by 1),
chat as (select cast(make_timestamp(ts_ms * 1000) as date) as day, count(*) as n,
                count(*) filter (where p is not null and coalesce(regexp_matches(mes_content, p), false)) as masked
         from clean, pattern where action_type = 4 group by 1),
idle as (select cast(make_timestamp((ts_ms - ts_ms % 3000) * 1000) as date) as day, count(*) as n from (
           select ts_ms - ts_ms % 3000 as ts_ms from clean where action_type = 0
           group by game_id, session_id, player_id, ts_ms - ts_ms % 3000 having count(*) >= 4) group by 1)
select d.day, d.n_events, coalesce(f.n, 0) as n_flood_windows, coalesce(b.n, 0) as n_new_blocks,
       d.n_events - coalesce(k.n, 0) as n_dropped, coalesce(c.n, 0) as n_chat, coalesce(c.masked, 0) as n_masked,
       coalesce(i.n, 0) as n_idle_alerts
from days d left join kept k using (day) left join floods f using (day) left join blocks b using (day)
  left join chat c using (day) left join idle i using (day)"""
