"""Read-only reports over the stored tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is written. Where a report's result can be stated in
plain SQL, the SQL sits beside it (``*_SQL``, DuckDB dialect over views named
like the tables) and the test suite checks the two agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playerlens.operators import approx, audit, behavior, counters, logs, metrics, moderation, records
from playerlens.session import use_utc
from playerlens.sources import tables
from playerlens.sources.lists import load_allowlist, load_vocabulary, vocabulary_pattern
from playerlens.sources.raw import distinct_records, parse_values

# Shared SQL fragments: a 3-second window start and an hour/day of ts_ms.
_W3 = "make_timestamp((ts_ms - ts_ms % 3000) * 1000)"
_W3_END = "make_timestamp((ts_ms - ts_ms % 3000 + 3000) * 1000)"
_HOUR = "make_timestamp((ts_ms - ts_ms % 3600000) * 1000)"
_DAY = "cast(make_timestamp(ts_ms * 1000) as date)"


def _events(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return tables.game_events(spark, base)


DETECT_FLOODING_SQL = f"""
select {_W3} as window_start, {_W3_END} as window_end, player_id, count(*) as n_events
from game_events group by all having count(*) >= 9"""


def detect_flooding(spark: SparkSession, base: str) -> DataFrame:
    """Every 3-second window in which a player sent at least 9 events."""
    return moderation.detect_flooding(_events(spark, base))


FLOODING_BY_ARRIVAL_TIME_SQL = """
select make_timestamp(epoch_us(ingest_ts) - epoch_us(ingest_ts) % 3000000) as window_start,
       make_timestamp(epoch_us(ingest_ts) - epoch_us(ingest_ts) % 3000000 + 3000000) as window_end,
       player_id, count(*) as n_events
from game_events group by all having count(*) >= 9"""


def flooding_by_arrival_time(spark: SparkSession, base: str) -> DataFrame:
    """Flood detection over arrival-time windows, for untrusted client clocks."""
    return moderation.detect_flooding(_events(spark, base), time_col="ingest_ts")


DETECT_IDLE_SQL = f"""
select {_W3} as window_start, {_W3_END} as window_end, game_id, session_id, player_id, count(*) as n_idle
from game_events where action_type = 0 group by all having count(*) >= 4"""


def detect_idle(spark: SparkSession, base: str) -> DataFrame:
    """Idle detections per game, session and player, before any blocking."""
    return moderation.detect_idle(_events(spark, base)).drop("last_role_id", "last_ts_ms")


ONLINE_PLAYERS_SQL = f"""
select {_W3} as window_start, {_W3_END} as window_end, game_id,
       count(distinct (session_id, player_id)) as online_number
from game_events group by all"""


def online_players(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (session, player) pairs per game and 3-second window (batch backfill)."""
    return metrics.online_players(_events(spark, base))


ONLINE_PLAYERS_BY_ARRIVAL_SQL = """
select make_timestamp(epoch_us(ingest_ts) - epoch_us(ingest_ts) % 3000000) as window_start,
       make_timestamp(epoch_us(ingest_ts) - epoch_us(ingest_ts) % 3000000 + 3000000) as window_end,
       game_id, count(distinct (session_id, player_id)) as online_number
from game_events group by all"""


def online_players_by_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Online players over arrival-time windows, for clients whose clocks cannot be trusted."""
    return metrics.online_players(_events(spark, base), time_col="ingest_ts")


UNIQUE_PLAYERS_SQL = f"""
select {_W3} as window_start, {_W3_END} as window_end, game_id, count(distinct player_id) as online_number
from game_events group by all"""


def unique_players(spark: SparkSession, base: str) -> DataFrame:
    """Distinct players per game and 3-second window, whatever their session."""
    return metrics.unique_players(_events(spark, base))


ROLE_POPULARITY_SQL = f"""
select {_W3} as window_start, {_W3_END} as window_end, role_id,
       count(distinct (game_id, session_id)) as online_number
from game_events group by all"""


def role_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (game, session) pairs per role and 3-second window (batch backfill)."""
    return metrics.role_popularity(_events(spark, base))


FIRST_ROLE_POPULARITY_SQL = f"""
with firsts as (
  select {_W3} as window_start, {_W3_END} as window_end, game_id, session_id,
         arg_min(role_id, (ts_ms, msg_index, role_id)) as role_id
  from game_events group by all)
select window_start, window_end, game_id, role_id, count(*) as online_number from firsts group by all"""


def first_role_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per game, window and the role each session used first in that window."""
    return metrics.first_role_popularity(_events(spark, base))


SESSION_ROSTERS_SQL = f"""
select {_W3} as window_start, {_W3_END} as window_end, game_id, session_id,
       list_sort(list_distinct(list(player_id))) as roster
from game_events group by all"""


def session_rosters(spark: SparkSession, base: str) -> DataFrame:
    """Ascending distinct players of each game session in each 3-second window."""
    return metrics.session_rosters(_events(spark, base))


ROSTER_RECURRENCE_SQL = f"""
with r as ({SESSION_ROSTERS_SQL})
select game_id, session_id, roster, count(*) as n_windows from r group by all"""


def roster_recurrence(spark: SparkSession, base: str) -> DataFrame:
    """In how many windows each game session had exactly each roster."""
    return metrics.roster_recurrence(metrics.session_rosters(_events(spark, base)))


IDLE_BURSTS_SQL = f"""
select {_W3} as window_start, {_W3_END} as window_end, game_id, session_id, player_id, role_id, ts_ms,
       count(*) as n_idle
from game_events where action_type = 0 group by all having count(*) >= 4"""


def idle_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Idle events repeated in one millisecond by the same game, session, player and role."""
    return metrics.idle_bursts(_events(spark, base))


CUMULATIVE_PLAYERS_SQL = f"""
with active as (select distinct {_HOUR} as window_start, game_id from game_events),
firsts as (select game_id, player_id, min(ts_ms) as ts_ms from game_events group by all),
newcomers as (select {_HOUR} as window_start, game_id, count(*) as n from firsts group by all)
select a.window_start, a.window_start + interval 1 hour as window_end, a.game_id,
       coalesce(n.n, 0) as new_players,
       sum(coalesce(n.n, 0)) over (partition by a.game_id order by a.window_start) as total_players
from active a left join newcomers n using (window_start, game_id)"""


def cumulative_players(spark: SparkSession, base: str) -> DataFrame:
    """Newcomers per game and hour, and the running total of players seen."""
    return metrics.cumulative_players(_events(spark, base))


SLIDING_WINDOW_COUNTS_SQL = """
with w as (
  select ts_ms - ts_ms % 15000 - k * 15000 as start_ms, game_id, action_type
  from game_events, range(4) t(k))
select make_timestamp(start_ms * 1000) as window_start, make_timestamp((start_ms + 60000) * 1000) as window_end,
       game_id, action_type, count(*) as n_events
from w group by all"""


def sliding_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per game and action in 60-second windows sliding by 15 seconds."""
    return metrics.sliding_window_counts(_events(spark, base))


PEAK_ONLINE_PLAYERS_SQL = f"""
with w as ({ONLINE_PLAYERS_SQL})
select game_id, cast(window_start as date) as day, max(online_number) as peak_online,
       arg_min(window_start, (-online_number, window_start)) as peak_window_start
from w group by all"""


def peak_online_players(spark: SparkSession, base: str) -> DataFrame:
    """Each game's daily peak of online players and the first window reaching it."""
    return metrics.peak_online_players(_events(spark, base))


ROLE_PLAYTIME_SQL = """
with o as (
  select game_id, player_id, session_id, role_id,
         lead(ts_ms) over (partition by game_id, player_id, session_id order by ts_ms, msg_index, role_id) - ts_ms as gap
  from game_events)
select game_id, player_id, role_id, sum(case when gap <= 300000 then gap else 0 end) as playtime_ms
from o group by all"""


def role_playtime(spark: SparkSession, base: str) -> DataFrame:
    """Time per game, player and role from gaps of up to 5 minutes between events."""
    return behavior.role_playtime(_events(spark, base))


PLAYER_PLAYTIME_SQL = """
with o as (
  select game_id, player_id,
         lead(ts_ms) over (partition by game_id, player_id, session_id order by ts_ms) - ts_ms as gap
  from game_events)
select game_id, player_id, sum(case when gap <= 300000 then gap else 0 end) as playtime_ms from o group by all"""


def player_playtime(spark: SparkSession, base: str) -> DataFrame:
    """Time per game and player: sittings split at pauses over 5 minutes."""
    return behavior.player_playtime(_events(spark, base))


GAME_ACTIVE_TIME_SQL = f"""
select game_id, {_HOUR} as hour, count(*) as n_events, count(distinct player_id) as n_players,
       count(distinct ts_ms // 60000) as active_minutes
from game_events group by all"""


def game_active_time(spark: SparkSession, base: str) -> DataFrame:
    """Events, players and active minutes per game and UTC hour."""
    return behavior.game_active_time(_events(spark, base))


BOSS_ATTACK_INTERVALS_SQL = """
with a as (
  select game_id, player_id, monster_type,
         ts_ms - lag(ts_ms) over (partition by game_id, player_id, monster_type order by ts_ms, msg_index) as gap
  from game_events where action_type = 2 and monster_type in (2, 3))
select game_id, player_id, monster_type, count(*) as n_attacks, min(gap) as min_gap_ms, max(gap) as max_gap_ms,
       avg(gap) as avg_gap_ms
from a group by all"""


def boss_attack_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Attacks on the two boss monster types and the gaps between them."""
    return behavior.boss_attack_intervals(_events(spark, base))


ROLE_SWITCHES_SQL = """
with o as (
  select game_id, session_id, player_id, role_id,
         lag(role_id) over (partition by game_id, session_id, player_id order by ts_ms, msg_index, role_id) as prev
  from game_events)
select game_id, session_id, player_id, count(distinct role_id) as n_roles,
       sum(case when prev <> role_id then 1 else 0 end) as n_switches
from o group by all having count(distinct role_id) >= 2"""


def role_switches(spark: SparkSession, base: str) -> DataFrame:
    """Players who changed role within a game session, and how often."""
    return behavior.role_switches(_events(spark, base))


PLAYER_ACTION_PROFILE_SQL = """
select game_id, player_id, count(*) filter (where action_type = 2) as monster_attacks,
       count(*) filter (where action_type = 1) as player_attacks,
       count(*) filter (where action_type = 3) as purchases
from game_events group by all"""


def player_action_profile(spark: SparkSession, base: str) -> DataFrame:
    """Monster attacks, player attacks and purchases per game and player."""
    return behavior.player_action_profile(_events(spark, base))


PVP_ATTACK_PAIRS_SQL = """
select game_id, player_id, attacked_role_id, count(*) as n_attacks
from game_events where action_type = 1 and attacked_role_id is not null group by all"""


def pvp_attack_pairs(spark: SparkSession, base: str) -> DataFrame:
    """How often each player attacked each other player, per game."""
    return behavior.pvp_attack_pairs(_events(spark, base))


MAP_ACTIVITY_HOURLY_SQL = f"""
select map_id, {_HOUR} as hour, count(*) as n_events, count(distinct player_id) as n_players
from game_events where map_id is not null group by all"""


def map_activity_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct players per map and UTC hour."""
    return behavior.map_activity_hourly(_events(spark, base))


IDLE_RATE_BY_GAME_SQL = f"""
select game_id, {_DAY} as day, count(*) as n_events, count(*) filter (where action_type = 0) as n_idle_events,
       (count(*) filter (where action_type = 0)) / count(*) as idle_share
from game_events group by all"""


def idle_rate_by_game(spark: SparkSession, base: str) -> DataFrame:
    """Share of idle events per game and UTC day."""
    return behavior.idle_rate_by_game(_events(spark, base))


PLAYER_DAILY_SUMMARY_SQL = f"""
select player_id, {_DAY} as day, count(*) as n_events, count(distinct game_id) as n_games,
       count(distinct (game_id, session_id)) as n_sessions, count(*) filter (where action_type = 4) as n_chat,
       count(*) filter (where action_type = 3) as purchases, min(ts_ms) as first_ts_ms, max(ts_ms) as last_ts_ms
from game_events group by all"""


def player_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per player and UTC day: events, games, sessions, chat, purchases, first and last event."""
    return behavior.player_daily_summary(_events(spark, base))


SESSION_SUMMARY_SQL = """
select game_id, session_id, count(distinct player_id) as n_players, count(distinct role_id) as n_roles,
       count(*) as n_events, min(ts_ms) as start_ms, max(ts_ms) as end_ms, max(ts_ms) - min(ts_ms) as length_ms
from game_events group by all"""


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per game session: players, roles, events, start, end and length."""
    return behavior.session_summary(_events(spark, base))


TOP_ACTIVE_PLAYERS_SQL = """
with c as (select game_id, player_id, count(*) as n_events from game_events group by all),
r as (select *, row_number() over (partition by game_id order by n_events desc, player_id) as rank from c)
select game_id, cast(rank as integer) as rank, player_id, n_events from r where rank <= 10"""


def top_active_players(spark: SparkSession, base: str) -> DataFrame:
    """The ten most active players of each game."""
    return behavior.top_active_players(_events(spark, base))


ITEM_PURCHASE_POPULARITY_SQL = """
select game_id, item_id, count(*) as n_purchases, count(distinct player_id) as n_buyers
from game_events where action_type = 3 and item_id is not null group by all"""


def item_purchase_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and distinct buyers per game and item."""
    return behavior.item_purchase_popularity(_events(spark, base))


MONSTER_ATTACK_STATS_SQL = """
select game_id, monster_type, count(*) as n_attacks, count(distinct player_id) as n_players,
       count(distinct monster_id) as n_monsters
from game_events where action_type = 2 and monster_type is not null group by all"""


def monster_attack_stats(spark: SparkSession, base: str) -> DataFrame:
    """Attacks, players and distinct monsters per game and monster type."""
    return behavior.monster_attack_stats(_events(spark, base))


LATE_ARRIVAL_PROFILE_SQL = f"""
with d as (select game_id, ts_ms, (epoch_us(ingest_ts) // 1000) - ts_ms as delay from game_events)
select game_id, {_HOUR} as hour, count(*) as n_events, count(*) filter (where delay > 60000) as n_late,
       max(delay) as max_delay_ms
from d group by all"""


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """How late events arrive per game and event hour, to choose a watermark delay."""
    return behavior.late_arrival_profile(_events(spark, base))


ROLE_SHARE_DAILY_SQL = f"""
with u as (select distinct {_DAY} as day, role_id, game_id, session_id from game_events),
d as (select day, count(distinct (game_id, session_id)) as total from u group by all)
select u.day, role_id, count(*) as n_sessions, count(*) / any_value(d.total) as share
from u join d using (day) group by all"""


def role_share_daily(spark: SparkSession, base: str) -> DataFrame:
    """Sessions using each role per UTC day, and their share of that day's sessions."""
    return behavior.role_share_daily(_events(spark, base))


DELIVERY_AUDIT_SQL = """
select msg_index - msg_index % 10000 as bucket_start, max(msg_index) - min(msg_index) + 1 as expected,
       count(*) as received, max(msg_index) - min(msg_index) + 1 - count(distinct msg_index) as missing,
       count(*) - count(distinct msg_index) as duplicates
from game_events group by all"""


def delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Lost and repeated producer sequence numbers per bucket of 10,000."""
    return audit.delivery_audit(_events(spark, base))


_MEMBER_ID = ("case when regexp_matches(trim(member, ' \t'), '^[+-]?[0-9]+$') "
              "then try_cast(trim(member, ' \t') as bigint) end")

LIST_SUMMARY_SQL = f"""
with a as (select distinct {_MEMBER_ID} as id from allowlist where {_MEMBER_ID} is not null)
select 'allowlist' as list_name, count(*) as size, min(id) as min_id, max(id) as max_id from a
union all
select 'blocklist', count(distinct player_id), min(player_id), max(player_id) from blocklist
union all
select 'vocabulary', count(distinct word), cast(null as bigint), cast(null as bigint)
from vocabulary where word is not null and word <> ''"""


def list_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size and id range of the allowlist and blocklist; size of the vocabulary."""
    use_utc(spark)
    return audit.list_summary(tables.allowlist(spark, base), tables.blocklist(spark, base),
                              tables.vocabulary(spark, base))


LOAD_ALLOWLIST_SQL = f"select distinct {_MEMBER_ID} as player_id from allowlist where {_MEMBER_ID} is not null"


def load_allowlist_table(spark: SparkSession, base: str) -> DataFrame:
    """The allowlist's raw members as distinct player ids."""
    use_utc(spark)
    return load_allowlist(tables.allowlist(spark, base))


LOAD_VOCABULARY_SQL = "select distinct word from vocabulary where word is not null and word <> ''"


def load_vocabulary_table(spark: SparkSession, base: str) -> DataFrame:
    """The masking vocabulary as distinct literal words."""
    use_utc(spark)
    return load_vocabulary(tables.vocabulary(spark, base))


ALLOWLIST_HYGIENE_SQL = f"""
select member, count(*) as n_copies, any_value({_MEMBER_ID}) as player_id,
       any_value({_MEMBER_ID}) is not null as valid,
       coalesce(any_value({_MEMBER_ID}) in (select player_id from blocklist), false) as is_blocked
from allowlist group by member"""


def allowlist_hygiene(spark: SparkSession, base: str) -> DataFrame:
    """Every raw allowlist member: copies, the player it names, validity, blocked anyway."""
    use_utc(spark)
    return audit.allowlist_hygiene(tables.allowlist(spark, base), tables.blocklist(spark, base))


COUNTER_REPORT_SQL = """
select game_id, count(*) as n_counters, count(distinct session_id) as n_sessions,
       count(distinct player_id) as n_players, sum(total_events) as total_events, max(last_seen_ms) as last_seen_ms
from activity_counters group by all"""


def counter_report(spark: SparkSession, base: str) -> DataFrame:
    """Stored counters per game: how many, over how many sessions and players, and their totals."""
    use_utc(spark)
    return audit.counter_report(tables.activity_counters(spark, base))


DROP_BLOCKED_SNAPSHOT_SQL = """
select * replace (timezone('UTC', ingest_ts) as ingest_ts)
from game_events where player_id not in (select player_id from blocklist)"""


def drop_blocked_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Every event of a player not on the stored blocklist, whatever its time."""
    use_utc(spark)
    return moderation.drop_blocked(tables.game_events(spark, base), tables.blocklist(spark, base), "snapshot")


KEEP_LISTED_SQL = f"""
select * replace (timezone('UTC', ingest_ts) as ingest_ts)
from game_events where player_id in (select {_MEMBER_ID} from allowlist where {_MEMBER_ID} is not null)"""


def keep_listed(spark: SparkSession, base: str) -> DataFrame:
    """Only the events of allowlisted players."""
    use_utc(spark)
    return moderation.keep_listed(tables.game_events(spark, base), load_allowlist(tables.allowlist(spark, base)))


CHAT_WORD_HITS_SQL = """
with w as (select distinct word from vocabulary where word is not null and word <> ''),
c as (select player_id, mes_content from game_events where action_type = 4 and mes_content is not null)
select w.word, count(c.player_id) as n_messages, count(distinct c.player_id) as n_players
from w left join c on position(w.word in c.mes_content) > 0 group by w.word"""


def chat_word_hits(spark: SparkSession, base: str) -> DataFrame:
    """Chat lines and players per vocabulary word, to tune the masking list."""
    use_utc(spark)
    return audit.chat_word_hits(tables.game_events(spark, base), tables.vocabulary(spark, base))


METRIC_ROLLUP_HOURLY_SQL = """
with f as (select entry_id, target_type, now_time, sum(online_number) as v from game_target group by all)
select entry_id, target_type, make_timestamp((now_time - now_time % 3600000) * 1000) as hour,
       count(*) as n_windows, max(v) as peak_online, avg(v) as avg_online
from f group by all"""


def metric_rollup_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly peak and mean of the folded per-window metrics, per game or role."""
    use_utc(spark)
    return metrics.metric_rollup_hourly(tables.game_target(spark, base))


LOG_LEVEL_SUMMARY_SQL = """
select cast(make_timestamp(ts * 1000) as date) as day, catalog, upper(trim(level, E' \\t\\n\\r')) as level,
       count(*) as n_lines, count(distinct rid) as n_requests
from service_logs group by all"""


def log_level_summary(spark: SparkSession, base: str) -> DataFrame:
    """Log lines and requests per UTC day, category and normalised level."""
    use_utc(spark)
    return logs.log_level_summary(tables.service_logs(spark, base))


ERROR_REQUEST_TRACES_SQL = """
select * from service_logs where rid in (
  select rid from service_logs where upper(trim(level, E' \\t\\n\\r')) = 'ERROR')"""


def error_request_traces(spark: SparkSession, base: str) -> DataFrame:
    """Every log line of the requests that logged an error."""
    use_utc(spark)
    return logs.error_request_traces(tables.service_logs(spark, base))


def normalize_records(spark: SparkSession, base: str) -> DataFrame:
    """Loose key-value records as typed columns with defaults."""
    use_utc(spark)
    return records.normalize_records(tables.loose_records(spark, base))


def record_field_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per loose-record field: values usable, null-like or unconvertible."""
    use_utc(spark)
    return records.record_field_quality(tables.loose_records(spark, base))


def unpack_record_sets(spark: SparkSession, base: str) -> DataFrame:
    """Documents of field names and value rows as one typed row per record."""
    use_utc(spark)
    return records.unpack_record_sets(tables.record_sets(spark, base))


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined raw records per reason and arrival hour."""
    use_utc(spark)
    parsed = parse_values(distinct_records(tables.raw_messages(spark, base)))
    return audit.reject_summary(parsed.where(parsed["reason"].isNotNull()))


def approx_online_players(spark: SparkSession, base: str) -> DataFrame:
    """Estimated online players per game and 3-second window (HyperLogLog)."""
    return approx.approx_online_players(_events(spark, base))


def approx_daily_active_players(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct players per game and UTC day (HyperLogLog++)."""
    return approx.approx_daily_active_players(_events(spark, base))


def session_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length per game."""
    return approx.session_length_quantiles(_events(spark, base))


APPROX_TOP_TALKERS_SQL = f"""
with p as (select {_DAY} as day, player_id, count(*) as n from game_events group by all),
d as (select {_DAY} as day, count(*) as total from game_events group by all)
select p.day, player_id, n as est_events from p join d using (day) where n >= 0.01 * total"""


def approx_top_talkers(spark: SparkSession, base: str) -> DataFrame:
    """Players producing at least 1% of a UTC day's events."""
    return approx.approx_top_talkers(_events(spark, base))


RUNNING_ACTIVITY_SQL = """
select game_id, session_id, player_id, count(*) as total_events, max(ts_ms) as last_seen_ms
from game_events group by all"""


def running_activity(spark: SparkSession, base: str) -> DataFrame:
    """Event totals and last-seen time per game, session and player (batch)."""
    return counters.running_activity(_events(spark, base))


def running_activity_silence(spark: SparkSession, base: str) -> DataFrame:
    """Running totals plus one-second arrival batches since each key's last event."""
    events = _events(spark, base)
    last = events.agg(F.max(F.floor(F.unix_micros("ingest_ts") / F.lit(1_000_000)))).first()[0]
    return counters.silence_by_batch(events, last)


SITTING_SUMMARY_SQL = """
with g as (
  select game_id, player_id, session_id, ts_ms,
         ts_ms - lag(ts_ms) over (partition by game_id, player_id, session_id order by ts_ms) as gap
  from game_events),
s as (
  select *, max(case when gap is null or gap > 300000 then ts_ms end)
              over (partition by game_id, player_id, session_id order by ts_ms
                    rows between unbounded preceding and current row) as sitting_start_ms
  from g)
select game_id, player_id, session_id, sitting_start_ms, max(ts_ms) as sitting_end_ms, count(*) as n_events,
       max(ts_ms) - sitting_start_ms as length_ms
from s group by game_id, player_id, session_id, sitting_start_ms"""


def sitting_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per sitting (activity split at pauses over 5 minutes) of each
    game, player and session: start, end, events and length. Summed per game
    and player, the lengths give player_playtime."""
    return behavior.sitting_summary(_events(spark, base))


CHAT_MASKING_BY_PLAYER_SQL = """
with words as (select distinct word from vocabulary where word is not null and word <> ''),
pattern as (
  select string_agg(regexp_replace(word, '([!-/:-@\\[-`{-~])', '\\\\\\1', 'g'), '|'
                    order by length(word) desc, word) as p from words)
select player_id, cast(make_timestamp(ts_ms * 1000) as date) as day, count(*) as n_chat,
       count(*) filter (where p is not null and coalesce(regexp_matches(mes_content, p), false)) as n_masked
from game_events, pattern where action_type = 4 group by all"""


def chat_masking_by_player(spark: SparkSession, base: str) -> DataFrame:
    """Per player and day, chat lines sent and lines with a listed word,
    before any blocking: finds repeat offenders for moderators."""
    events = _events(spark, base)
    pattern = vocabulary_pattern(tables.vocabulary(spark, base))
    return behavior.chat_masking_by_player(moderation.mask_chat(moderation.chat_events(events), pattern))


RUNNING_ACTIVITY_SILENCE_SQL = """
with g as (select max(epoch_us(ingest_ts) // 1000000) as last from game_events)
select game_id, session_id, player_id, count(*) as total_events, max(ts_ms) as last_seen_ms,
       any_value(g.last) - max(epoch_us(ingest_ts) // 1000000) as silent_batches
from game_events, g group by game_id, session_id, player_id"""

