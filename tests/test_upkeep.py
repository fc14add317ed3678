"""Jobs that go on from lasting tables, and the operators behind them, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playerlens.operators import coplayers, counters, floods, metrics, moderation
from playerlens.plans import insights, jobs, upkeep
from playerlens.sources import tables
from playerlens.sources.lists import load_allowlist, load_blocklist
from tests.conftest import sf_dir
from tests.helpers import rows_of

DAY = dt.timedelta(days=1)


def test_refresh_equals_a_full_count_after_each_day(spark, tmp_path):
    base, state = str(tmp_path / "tables"), str(tmp_path / "state")
    for name in ("allowlist", "blocklist", "game_target"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    # A third of the events arrive days later, so that windows change and blocks come late.
    late = F.make_dt_interval(F.when(F.col("msg_index") % 3 == 0, F.col("msg_index") % 4).otherwise(0).cast("int"))
    events = tables.game_events(spark, sf_dir("sf0.001")).withColumn("ingest_ts", F.col("ingest_ts") + late)
    events.write.parquet(f"{base}/game_events.parquet")
    changes = upkeep.metrics_refresh_job(spark, base, state).collect()
    days = sorted({r.run_day for r in changes})
    current = {}
    for day in days:
        for r in changes:
            if r.run_day == day:
                key = (r.entry_id, r.target_type, r.now_time)
                assert current.get(key, 0) == r.old_number != r.new_number
                current[key] = r.new_number
        if day in (days[0], days[len(days) // 2], days[-1]):
            events = tables.game_events(spark, base).where(F.to_date("ingest_ts") <= F.lit(day))
            run = jobs.Run(spark, base, "full_count", events=events)
            counted = metrics.metric_rows(run.clean_events).collect()
            assert {k: v for k, v in current.items() if v} == {(r.entry_id, r.target_type, r.now_time): r.online_number for r in counted}
    assert any(r.old_number < r.new_number for r in changes) and any(r.old_number > r.new_number for r in changes)
    # Nothing changes when the job runs again.
    assert sorted(upkeep.metrics_refresh_job(spark, base, state).collect()) == sorted(changes)
    table = rows_of(upkeep.refreshed_metrics(spark, base, state).where("online_number != 0"), upkeep.METRIC_KEY + ["online_number"])
    full = rows_of(jobs.game_metrics_job(spark, base).where("online_number != 0"), upkeep.METRIC_KEY + ["online_number"])
    assert table == full


def test_refresh_skips_events_from_before_the_touched_windows(spark, tmp_path, monkeypatch):
    read = []
    for module, name in ((moderation, "detect_flooding"), (metrics, "metric_rows")):
        monkeypatch.setattr(module, name, lambda events, *rest, run=getattr(module, name): read.append(events) or run(events, *rest))
    base, day = sf_dir("sf0.001"), dt.date(2024, 5, 11)
    upkeep.refresh_metrics(spark, base, str(tmp_path), day)
    events = tables.game_events(spark, base)
    oldest = events.where(F.to_date("ingest_ts") == F.lit(day)).agg(F.min("ts_ms")).first()[0]
    for rows in read:
        # A bound on the stored column itself, which Parquet can use.
        [bound] = {int(n) for n in re.findall(r"ts_ms#\d+L >= (\d+)", rows._jdf.queryExecution().optimizedPlan().toString())}
        assert events.agg(F.min("ts_ms")).first()[0] < bound <= oldest
    assert len(read) == 2


def test_refresh_with_odd_event_times(spark, tmp_path):
    """Clients' clocks may be off by centuries (times made up for the test), and all of a day's may be unusable."""
    base = str(tmp_path / "tables")
    for name in ("allowlist", "blocklist", "game_target"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    day, rest = F.to_date("ingest_ts"), F.col("msg_index") % 50
    time = F.when(day == "2024-05-09", 9 * 10**15).when(rest == 0, -5_000_000_000).when(rest == 1, -62_135_596_800_000)
    events = tables.game_events(spark, sf_dir("sf0.001")).where(day.between("2024-05-09", "2024-05-10"))
    events.withColumn("ts_ms", F.coalesce(time, F.col("ts_ms"))).write.parquet(f"{base}/game_events.parquet")
    changes = upkeep.metrics_refresh_job(spark, base).where("new_number != 0")
    counted = metrics.metric_rows(jobs.Run(spark, base, "full_count").clean_events)
    assert rows_of(changes, [*upkeep.METRIC_KEY, "new_number"]) == rows_of(counted, [*upkeep.METRIC_KEY, "online_number"])
    assert {r.run_day for r in changes.collect()} == {dt.date(2024, 5, 10)}


@pytest.mark.parametrize("crowd", [3, 8, 500])
def test_coplayers_in_crowded_sessions(spark, crowd):
    rng = random.Random(crowd)
    seen = {(g, s, p) for g in range(2) for s in range(25) for p in rng.sample(range(60), rng.choice([1, 2, 4, 9]))}
    seen |= {(0, 99, p) for p in range(0, 60, 2)} | {(1, 98, p) for p in range(0, 60, 3)} | {(1, 97, p) for p in range(100, 130)}
    shared, sessions = Counter(), defaultdict(set)
    for g, s, p in seen:
        sessions[g, s].add(p)
    for held in sessions.values():
        shared.update((a, b) for a in held for b in held if a != b)
    expected = []
    for player in sorted({a for a, _ in shared}):
        best = sorted((-n, b) for (a, b), n in shared.items() if a == player)[:5]
        expected += [(player, i + 1, b, -n) for i, (n, b) in enumerate(best)]
    table = spark.createDataFrame(sorted(seen), "game_id int, session_id bigint, player_id bigint").repartition(3)
    assert sorted(map(tuple, coplayers.frequent_coplayers(table, crowd=crowd).collect())) == expected


def test_floods_across_buckets(spark):
    """Against a search over all spans, with buckets so short that floods cross them."""
    rng = random.Random(4)
    events = [(p, t) for p in range(4) for start in range(0, 60_000, 7000)
              for t in [start + rng.randrange(4000) for _ in range(rng.randrange(14))] + [start + 500] * rng.randrange(3)]
    expected = []
    for player in range(4):
        times = sorted(t for p, t in events if p == player)
        held = []  # rows of each flood, as ranges of positions
        for i in range(len(times)):
            j = max(k for k in range(len(times)) if times[k] < times[i] + 3000)
            first = times.index(times[i])
            if j - first + 1 >= 9:
                if held and first <= held[-1][1]:
                    held[-1][1] = max(j, held[-1][1])
                else:
                    held.append([first, j])
        expected += [(player, times[a], times[b], b - a + 1) for a, b in held]
    table = spark.createDataFrame(events, "player_id bigint, ts_ms bigint")
    found = floods.flood_episodes(table, bucket_ms=6000).select("player_id", F.unix_millis("flood_start"), F.unix_millis("flood_end"), "n_events")
    assert sorted(map(tuple, found.collect())) == expected and expected


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_temporary_blocks(spark, dataset):
    base = sf_dir(dataset)
    events = tables.game_events(spark, base)
    starts = defaultdict(list)
    for r in load_blocklist(tables.blocklist(spark, base)).collect():
        starts[r.player_id].append((r.blocked_at, 0))
    exempt = {r.player_id for r in load_allowlist(tables.allowlist(spark, base)).collect()}
    for r in moderation.detect_flooding(events).collect():
        if r.player_id not in exempt:
            starts[r.player_id].append((r.window_end, 1))
    expected = {}
    for player, held in starts.items():
        for start, flood in sorted(held):
            last = expected.get(player, [])
            if last and start <= last[-1][1]:
                last[-1][1], last[-1][2] = start + DAY, last[-1][2] + flood
            else:
                expected.setdefault(player, []).append([start, start + DAY, flood, 0])
    for r in events.select("player_id", F.timestamp_millis("ts_ms").alias("at")).collect():
        for block in expected.get(r.player_id, []):
            block[3] += r.at is not None and block[0] <= r.at < block[1]
    found = upkeep.temporary_blocks_job(spark, base).collect()
    assert sorted(map(tuple, found)) == sorted((p, *b) for p, held in expected.items() for b in held)


def test_active_players_over_several_days(spark, tmp_path):
    base = sf_dir("sf0.01")
    events = tables.game_events(spark, base)
    seen = defaultdict(set)
    for r in events.select("game_id", "player_id", F.to_date(F.timestamp_millis("ts_ms")).alias("day")).distinct().collect():
        seen[r.game_id, r.day].add(r.player_id)
    # Late events come in a second run, and some again.
    state = str(tmp_path)
    upkeep.daily_players(spark, events.where("msg_index % 3 > 0"), state)
    daily = upkeep.daily_players(spark, events.where("msg_index % 3 < 2"), state)
    for days in (1, 7):
        found = {(r.game_id, r.day): r.active_estimate for r in upkeep.active_players(daily, days).collect()}
        assert set(found) == set(seen)
        for (game, day), n in found.items():
            exact = len(set().union(*[seen.get((game, day - i * DAY), set()) for i in range(days)]))
            assert abs(n - exact) <= 0.05 * exact


@pytest.mark.parametrize("job, table", [(jobs.replay_rejects_job, "events"), (insights.blocklist_history, "history")])
def test_lasting_tables_take_each_row_once(spark, tmp_path, job, table):
    first = rows_of(job(spark, sf_dir("odd"), state=str(tmp_path)))
    assert rows_of(job(spark, sf_dir("odd"), state=str(tmp_path))) == first
    assert first and rows_of(spark.read.parquet(f"{tmp_path}/{table}"), list(spark.read.parquet(f"{tmp_path}/{table}").columns)) == first


def test_returned_events_join_the_clean_ones_once(spark, tmp_path):
    base, state = sf_dir("sf0.01"), str(tmp_path)
    players = load_blocklist(tables.blocklist(spark, base))
    first = rows_of(jobs.lift_blocks_job(spark, base, players, state=state))
    assert first and not rows_of(jobs.lift_blocks_job(spark, base, players, state=state))
    assert rows_of(spark.read.parquet(f"{state}/clean_events")) == first


def test_removal_table_equals_a_check_of_each_prefix(spark):
    rng = random.Random(8)
    rows = [(g, s, p, 1, 1, None) for g in range(6) for s in range(12) for p in range(5)]
    removed = {(5,), (0, 3), (1, 4, 2), (9, 9)} | {(rng.randrange(5), rng.randrange(12), rng.randrange(5)) for _ in range(90)}
    stored = spark.createDataFrame(rows, "game_id int, session_id bigint, player_id bigint, total_events bigint, last_seen_ms bigint, expires_at timestamp")
    table = spark.createDataFrame([r + (None,) * (3 - len(r)) for r in removed], "game_id int, session_id bigint, player_id bigint")
    expected = [r for r in rows if not any(r[:n] in removed for n in (1, 2, 3))]
    for removals in (table, list(removed)):
        assert sorted(tuple(r)[:3] for r in counters.prune_state(stored, "2024-05-13", removals).collect()) == [r[:3] for r in expected]


def test_sessions_close_once(spark, tmp_path):
    base, state = sf_dir("sf0.001"), str(tmp_path)
    before = jobs.activity_counter_job(spark, base).collect()
    closed = upkeep.session_close_job(spark, base, state).collect()
    until = dt.datetime(2024, 5, 12, tzinfo=dt.timezone.utc).timestamp() * 1000
    sessions = defaultdict(list)
    for r in before:
        sessions[r.game_id, r.session_id].append(r)
    expected = [(*key, len(held), sum(r.total_events for r in held), max(r.last_seen_ms for r in held))
                for key, held in sessions.items() if all(r.last_seen_ms <= until for r in held)]
    assert sorted(map(tuple, closed)) == sorted(expected) and closed
    kept = jobs.VersionedTable(spark, f"{state}/activity_counters", None).read().collect()
    assert sum(r.total_events for r in kept) + sum(r.total_events for r in closed) == sum(r.total_events for r in before)
    assert upkeep.session_close_job(spark, base, state).count() == 0
    assert sorted(jobs.VersionedTable(spark, f"{state}/session_history", None).read().collect()) == sorted(closed)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_archive_holds_each_message_once(spark, tmp_path, dataset):
    base, state = sf_dir(dataset), str(tmp_path)
    found = sorted(map(tuple, upkeep.event_archive_job(spark, base, state).collect()))
    rows = tables.game_events(spark, base).select(
        "msg_index", "ingest_ts", "ts_ms", F.to_date("ingest_ts"), F.to_date(F.timestamp_millis("ts_ms"))).collect()
    added, repeated, seen = Counter(), Counter(), set()
    for index, _, _, run_day, event_day in sorted(rows, key=lambda r: r[:3]):
        (repeated if index in seen else added)[run_day, event_day] += 1
        seen.add(index)
    assert found == sorted((*k, added[k], repeated[k]) for k in added | repeated)
    archive = spark.read.parquet(f"{state}/events")
    assert archive.count() == archive.select("msg_index").distinct().count() == len(seen)
    assert sorted(map(tuple, upkeep.event_archive_job(spark, base, state).collect())) == found
