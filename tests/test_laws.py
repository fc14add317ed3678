"""Laws and brute-force checks for results that plain SQL cannot state
exactly: estimates, round trips, open choices and cross-query identities."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from playerlens.operators import approx, audit, behavior, metrics, moderation
from playerlens.plans import jobs, reports
from playerlens.sources import tables
from tests.conftest import sf_dir
from tests.helpers import rows_of

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def events(request, spark):
    return tables.game_events(spark, sf_dir(request.param))


def test_role_playtime_sums_to_player_playtime(events):
    per_role = behavior.role_playtime(events).groupBy("game_id", "player_id").agg(F.sum("playtime_ms").alias("t"))
    per_player = behavior.player_playtime(events).withColumnRenamed("playtime_ms", "t")
    assert sorted(per_role.collect()) == sorted(per_player.select("game_id", "player_id", "t").collect())


def test_sittings_sum_to_player_playtime(events):
    sittings = behavior.sitting_summary(events).groupBy("game_id", "player_id").agg(
        F.sum("length_ms").cast("bigint").alias("t"))
    playtime = behavior.player_playtime(events).withColumnRenamed("playtime_ms", "t")
    assert sorted(sittings.collect()) == sorted(playtime.select("game_id", "player_id", "t").collect())
    narrow = behavior.sitting_summary(events, bucket_ms=1_000).collect()
    assert sorted(narrow) == sorted(behavior.sitting_summary(events).collect())


def test_bucket_width_does_not_change_gaps(events):
    narrow = behavior.role_playtime(events, bucket_ms=1_000).collect()
    wide = behavior.role_playtime(events, bucket_ms=10 ** 12).collect()
    assert sorted(narrow) == sorted(wide)
    assert sorted(behavior.role_switches(events, bucket_ms=1_000).collect()) == \
        sorted(behavior.role_switches(events, bucket_ms=10 ** 12).collect())


def test_top_k_slices_match_single_ranking(events):
    assert sorted(behavior.top_active_players(events, spread=1).collect()) == \
        sorted(behavior.top_active_players(events, spread=64).collect())


def test_unique_never_exceeds_online(events):
    joined = metrics.unique_players(events).alias("u").join(
        metrics.online_players(events).alias("o"), ["window_start", "game_id"])
    assert joined.where(F.col("u.online_number") > F.col("o.online_number")).count() == 0


def test_cumulative_players_laws(events):
    rows = metrics.cumulative_players(events).orderBy("game_id", "window_start").collect()
    distinct = {r.game_id: r.n for r in events.groupBy("game_id").agg(F.count_distinct("player_id").alias("n")).collect()}
    last = {}
    for r in rows:
        assert r.total_players >= last.get(r.game_id, 0)
        last[r.game_id] = r.total_players
    assert last == distinct


def test_approx_online_players_error(events):
    exact = metrics.online_players(events)
    est = approx.approx_online_players(events)
    j = exact.join(est, ["window_start", "game_id"], "full_outer").collect()
    assert all(r.online_number is not None and r.online_estimate is not None for r in j)
    errs = [abs(r.online_estimate - r.online_number) / r.online_number for r in j]
    assert all(e <= 0.15 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)
    assert all(r.online_estimate >= 1 for r in j)


def test_approx_daily_active_error(events):
    exact = events.groupBy("game_id", F.to_date(F.timestamp_millis("ts_ms")).alias("day")).agg(
        F.count_distinct("player_id").alias("n"))
    j = exact.join(approx.approx_daily_active_players(events), ["game_id", "day"], "full_outer").collect()
    assert all(abs(r.active_estimate - r.n) <= 0.05 * r.n for r in j)


def test_session_length_quantiles_rank_error(events):
    lengths = {}
    for r in behavior.session_summary(events).select("game_id", "length_ms").collect():
        lengths.setdefault(r.game_id, []).append(r.length_ms)
    for r in approx.session_length_quantiles(events).collect():
        xs = lengths[r.game_id]
        assert r.n_sessions == len(xs)
        assert r.p50_ms <= r.p90_ms <= r.p99_ms
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            at_most = sum(x <= v for x in xs) / len(xs)
            below = sum(x < v for x in xs) / len(xs)
            assert at_most >= q - 0.01 and below <= q + 0.01


def test_top_talkers_bounds(events):
    day = F.to_date(F.timestamp_millis("ts_ms"))
    counts = {(r.day, r.player_id): r.n for r in events.groupBy(day.alias("day"), "player_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r.day: r.n for r in events.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.day, r.player_id): r.est_events for r in approx.approx_top_talkers(events).collect()}
    for (d, p), n in counts.items():
        share = n / totals[d]
        if share >= 0.01:
            assert (d, p) in got
        if (d, p) in got:
            assert share >= 0.009
            assert abs(got[(d, p)] - n) <= 0.001 * totals[d]


def test_publish_omits_null_fields(spark, events):
    row = jobs.encode_events(events.where(F.col("mes_content").isNull()).limit(1)).collect()[0]
    body = json.loads(row.value)
    assert "mesContent" not in body and list(body)[:2] == ["key", "index"]


def test_dedup_events_law(events):
    out = audit.dedup_events(events)
    assert out.count() == events.select("msg_index").distinct().count()
    firsts = events.groupBy("msg_index").agg(F.min("ingest_ts").alias("t"))
    assert out.join(firsts, "msg_index").where(F.col("ingest_ts") != F.col("t")).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_no_vocabulary_word_survives_masking(spark, dataset):
    base = sf_dir(dataset)
    words = [r.word for r in tables.vocabulary(spark, base).collect() if r.word and "*" not in r.word]
    chat = jobs.chat_moderation_job(spark, base)
    for r in chat.select("mes_content").collect():
        if r.mes_content:
            assert not any(w in r.mes_content for w in words)


@pytest.mark.parametrize("dataset", DATASETS)
def test_blocking_impact_laws(spark, dataset):
    for r in jobs.blocking_impact(spark, sf_dir(dataset)).collect():
        assert r.n_dropped_as_of <= r.n_dropped_snapshot == r.n_events


@pytest.mark.parametrize("dataset", DATASETS)
def test_field_quality_sums_to_object_bodies(spark, dataset):
    base = sf_dir(dataset)
    quality = reports.record_field_quality(spark, base).collect()
    objects = spark.read.parquet(f"{base}/loose_records.parquet").where(
        F.schema_of_variant(F.try_parse_json("body")).startswith("OBJECT")).count()
    assert len(quality) == 8
    assert all(r.n_valid + r.n_null_like + r.n_invalid == objects for r in quality)


# Made-up loose records covering each conversion rule.
LOOSE = [
    (1, '{"playerId": " 42 ", "gameId": "3", "level": "-7", "balance": "10.005", "winRate": "5e-1", '
        '"createdAt": "2024-02-29 23:59:59", "nickname": "  spaced  ", "vip": "TRUE"}'),
    (2, '{"playerId": "12.5", "gameId": "99999999999", "level": "x", "balance": "1e3", "winRate": 0.25, '
        '"createdAt": "2024-02-30 10:00:00", "nickname": "null", "vip": "1"}'),
    (3, '{"playerId": null, "gameId": {"a": 1}, "level": "undefined", "balance": " NULL ", '
        '"createdAt": "2024/01/01 00:00:00", "nickname": {"n": 1}, "vip": "yes"}'),
    (4, '{"playerId": 7, "balance": 3, "winRate": "abc", "vip": false, "nickname": "None"}'),
    (5, '{"playerId": "1"'),
    (6, None),
]


# Made-up record sets: names or named objects, short and long rows, junk.
SETS = [
    (1, '{"fs": [{"name": "playerId"}, "itemId", "price", "qty", "boughtAt"], '
        '"rs": [["1", "2", "3.456", "4", "2024-05-06 01:02:03"], ["5"], "junk", ["6", "7", "8", "9", "bad", "x"]]}'),
    (2, '{"rs": [["1"]]}'),
    (3, '{"fs": ["qty", "playerId"], "rs": [], "extra": 1}'),
    (4, '{"fs": ["qty", "playerId"], "rs": [[" 3 ", null], ["undefined", "x"]]}'),
    (5, '{"fs": ["playerId"], "rs": [[1]'),
]


def test_prune_state_removals(spark):
    base = sf_dir("sf0.01")
    stored = tables.activity_counters(spark, base)
    game = stored.select("game_id").first()[0]
    kept = jobs.prune_state(spark, base, removals=[(game,)])
    assert kept.where(F.col("game_id") == game).count() == 0
    assert kept.where(F.col("expires_at") <= F.lit("2024-05-13 00:00:00").cast("timestamp")).count() == 0


def test_log_archive_files_by_day_and_catalog(spark):
    base = sf_dir("sf0.01")
    lines = jobs.log_archive_job(spark, base)
    assert lines.where(F.col("catalog").startswith("framework")).count() == 0
    sample = lines.first()
    assert len(sample.day) == 8 and sample.line[4] == "-" and sample.line[19] == ","


def test_drop_blocked_snapshot_ignores_time(spark):
    base = sf_dir("odd")
    events = tables.game_events(spark, base)
    listed = {r.player_id for r in tables.blocklist(spark, base).collect()}
    kept = moderation.drop_blocked(events, tables.blocklist(spark, base), "snapshot")
    assert kept.where(F.col("player_id").isin(list(listed))).count() == 0
    assert kept.count() == events.where(~F.col("player_id").isin(list(listed))).count()


def test_lists_above_the_broadcast_limit_join_the_same(spark):
    base = sf_dir("odd")
    events = tables.game_events(spark, base)
    blocked = tables.blocklist(spark, base)
    for mode in ("as_of", "snapshot"):
        assert rows_of(moderation.drop_blocked(events, blocked, mode, row_limit=0)) == \
            rows_of(moderation.drop_blocked(events, blocked, mode))
    from playerlens.sources.lists import load_allowlist
    allowed = load_allowlist(tables.allowlist(spark, base))
    assert rows_of(moderation.keep_listed(events, allowed, row_limit=0)) == \
        rows_of(moderation.keep_listed(events, allowed))


def test_alert_outbox_is_written_once_across_reruns(spark, tmp_path):
    base = sf_dir("sf0.01")
    outbox = str(tmp_path / "outbox")
    first = jobs.idle_alert_job(spark, base, outbox)
    again = jobs.idle_alert_job(spark, base, outbox)
    stored = spark.read.parquet(outbox)
    assert stored.count() == first.count() == again.count()
    assert stored.select("alert_id").distinct().count() == stored.count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_flood_block_job_is_idempotent_and_never_removes(spark, dataset):
    base = sf_dir(dataset)
    first = rows_of(jobs.flood_block_job(spark, base))
    assert rows_of(jobs.flood_block_job(spark, base)) == first
    stored = {r.player_id: r.blocked_at for r in tables.blocklist(spark, base).collect()}
    merged = {r[0]: r[1] for r in first.elements()}
    for player, start in stored.items():
        assert player in merged and merged[player] <= start


@pytest.mark.parametrize("bucket", [7, 10_000, 100_000])
def test_delivery_audit_matches_python(spark, bucket):
    # Made-up sequence numbers: gaps, repeats, a bucket wider than one bitmap.
    from collections import defaultdict

    numbers = [1, 2, 2, 5, 9, 9, 9, 10, 40_000, 40_001, 99_999, 100_000, 100_003, 70_000]
    events = spark.createDataFrame([(n,) for n in numbers], "msg_index bigint")
    seen = defaultdict(list)
    for n in numbers:
        seen[n - n % bucket].append(n)
    expected = {b: (max(v) - min(v) + 1, len(v), max(v) - min(v) + 1 - len(set(v)), len(v) - len(set(v)))
                for b, v in seen.items()}
    got = {r.bucket_start: (r.expected, r.received, r.missing, r.duplicates)
           for r in audit.delivery_audit(events, bucket).collect()}
    assert got == expected


def test_empty_lists(spark):
    events = tables.game_events(spark, sf_dir("sf0.001"))
    no_members = spark.createDataFrame([("abc",), ("12.5",), ("",)], "member string")
    no_blocks = spark.createDataFrame([], "player_id bigint, blocked_at timestamp")
    no_words = spark.createDataFrame([("",), (None,)], "word string")
    summary = {r.list_name: (r.size, r.min_id, r.max_id)
               for r in audit.list_summary(no_members, no_blocks, no_words).collect()}
    assert summary == {"allowlist": (0, None, None), "blocklist": (0, None, None), "vocabulary": (0, None, None)}
    assert audit.chat_word_hits(events, no_words).count() == 0
    assert rows_of(moderation.drop_blocked(events, no_blocks)) == rows_of(events)
