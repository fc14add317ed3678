"""Every report that plain SQL can state must agree with that SQL (run by
DuckDB) on the sample tables, including the copy with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import pytest

from playerlens.plans import reports
from tests.conftest import sf_dir
from tests.helpers import diff, duck_rows, rows_of

CASES = {
    "detect_flooding": (reports.detect_flooding, reports.DETECT_FLOODING_SQL),
    "flooding_by_arrival_time": (reports.flooding_by_arrival_time, reports.FLOODING_BY_ARRIVAL_TIME_SQL),
    "detect_idle": (reports.detect_idle, reports.DETECT_IDLE_SQL),
    "online_players": (reports.online_players, reports.ONLINE_PLAYERS_SQL),
    "online_players_by_arrival": (reports.online_players_by_arrival, reports.ONLINE_PLAYERS_BY_ARRIVAL_SQL),
    "unique_players": (reports.unique_players, reports.UNIQUE_PLAYERS_SQL),
    "role_popularity": (reports.role_popularity, reports.ROLE_POPULARITY_SQL),
    "first_role_popularity": (reports.first_role_popularity, reports.FIRST_ROLE_POPULARITY_SQL),
    "session_rosters": (reports.session_rosters, reports.SESSION_ROSTERS_SQL),
    "roster_recurrence": (reports.roster_recurrence, reports.ROSTER_RECURRENCE_SQL),
    "idle_bursts": (reports.idle_bursts, reports.IDLE_BURSTS_SQL),
    "cumulative_players": (reports.cumulative_players, reports.CUMULATIVE_PLAYERS_SQL),
    "sliding_window_counts": (reports.sliding_window_counts, reports.SLIDING_WINDOW_COUNTS_SQL),
    "peak_online_players": (reports.peak_online_players, reports.PEAK_ONLINE_PLAYERS_SQL),
    "role_playtime": (reports.role_playtime, reports.ROLE_PLAYTIME_SQL),
    "player_playtime": (reports.player_playtime, reports.PLAYER_PLAYTIME_SQL),
    "game_active_time": (reports.game_active_time, reports.GAME_ACTIVE_TIME_SQL),
    "boss_attack_intervals": (reports.boss_attack_intervals, reports.BOSS_ATTACK_INTERVALS_SQL),
    "role_switches": (reports.role_switches, reports.ROLE_SWITCHES_SQL),
    "player_action_profile": (reports.player_action_profile, reports.PLAYER_ACTION_PROFILE_SQL),
    "pvp_attack_pairs": (reports.pvp_attack_pairs, reports.PVP_ATTACK_PAIRS_SQL),
    "map_activity_hourly": (reports.map_activity_hourly, reports.MAP_ACTIVITY_HOURLY_SQL),
    "idle_rate_by_game": (reports.idle_rate_by_game, reports.IDLE_RATE_BY_GAME_SQL),
    "player_daily_summary": (reports.player_daily_summary, reports.PLAYER_DAILY_SUMMARY_SQL),
    "session_summary": (reports.session_summary, reports.SESSION_SUMMARY_SQL),
    "top_active_players": (reports.top_active_players, reports.TOP_ACTIVE_PLAYERS_SQL),
    "item_purchase_popularity": (reports.item_purchase_popularity, reports.ITEM_PURCHASE_POPULARITY_SQL),
    "monster_attack_stats": (reports.monster_attack_stats, reports.MONSTER_ATTACK_STATS_SQL),
    "late_arrival_profile": (reports.late_arrival_profile, reports.LATE_ARRIVAL_PROFILE_SQL),
    "role_share_daily": (reports.role_share_daily, reports.ROLE_SHARE_DAILY_SQL),
    "delivery_audit": (reports.delivery_audit, reports.DELIVERY_AUDIT_SQL),
    "list_summary": (reports.list_summary, reports.LIST_SUMMARY_SQL),
    "load_allowlist": (reports.load_allowlist_table, reports.LOAD_ALLOWLIST_SQL),
    "load_vocabulary": (reports.load_vocabulary_table, reports.LOAD_VOCABULARY_SQL),
    "allowlist_hygiene": (reports.allowlist_hygiene, reports.ALLOWLIST_HYGIENE_SQL),
    "counter_report": (reports.counter_report, reports.COUNTER_REPORT_SQL),
    "drop_blocked_snapshot": (reports.drop_blocked_snapshot, reports.DROP_BLOCKED_SNAPSHOT_SQL),
    "keep_listed": (reports.keep_listed, reports.KEEP_LISTED_SQL),
    "chat_word_hits": (reports.chat_word_hits, reports.CHAT_WORD_HITS_SQL),
    "metric_rollup_hourly": (reports.metric_rollup_hourly, reports.METRIC_ROLLUP_HOURLY_SQL),
    "log_level_summary": (reports.log_level_summary, reports.LOG_LEVEL_SUMMARY_SQL),
    "error_request_traces": (reports.error_request_traces, reports.ERROR_REQUEST_TRACES_SQL),
    "approx_top_talkers": (reports.approx_top_talkers, reports.APPROX_TOP_TALKERS_SQL),
    "running_activity_silence": (reports.running_activity_silence, reports.RUNNING_ACTIVITY_SILENCE_SQL),
    "sitting_summary": (reports.sitting_summary, reports.SITTING_SUMMARY_SQL),
    "chat_masking_by_player": (reports.chat_masking_by_player, reports.CHAT_MASKING_BY_PLAYER_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, dataset):
    fn, sql = CASES[name]
    base = sf_dir(dataset)
    got = fn(spark, base)
    mine = rows_of(got)
    theirs = duck_rows(base, sql, got.columns)
    assert mine == theirs, diff(mine, theirs)
