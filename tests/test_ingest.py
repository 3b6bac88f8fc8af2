"""Tests for ring buffer ingestion: a step-by-step example, incremental loads and idempotency."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, unix_micros

from fleetring.jobs import backlog, ingest, logbook, maintenance, onboarding
from fleetring.operators.history import unroll_ring
from fleetring.plans import inputs, loading
from fleetring.schemas import FEED_SCHEMA
from fleetring.sources.catalog import Catalog
from fleetring.sources.tables import read_table
from tests.brute_force import store as brute_force
from tests.brute_force.basics import DAY, SECOND
from tests.comparing import assert_same_rows, executed_plans, make_df, collect_rows
from tests.odd_fleet import START


@pytest.fixture
def store(spark, odd_fleet, tmp_path):
    return inputs.open_working_store(spark, odd_fleet.path, tmp_path)


@pytest.fixture
def feed(spark, odd_fleet):
    return read_table(spark, odd_fleet.path, "feed")


def test_six_slot_ring_history_after_each_reading(
    spark, make_fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetring.sources.catalog.MAX_FOLDERS", 3)
    fleet = make_fleet(
        devices=[(1, "s", "a")],
        device_metadata=[(1, 1, 6, 10)],
        ring_cursors=[(1, 1, 1, 0)],
    )
    store = inputs.open_working_store(spark, fleet.path, tmp_path)
    # Each step is (payload, arrival time, expected history as {payload: timestamp}), with times in seconds.
    steps = [
        (1, 10, {1: 10}),
        (2, 20, {1: 10, 2: 20}),
        (3, 24, {1: 14, 3: 24}),
        (4, 49, {1: 9, 3: 19, 4: 49}),
        (5, 59, {1: 9, 3: 19, 4: 49, 5: 59}),
        (6, 79, {4: 49, 5: 59, 6: 79}),
        (7, 119, {6: 79, 7: 119}),
        (0, 119, {6: 79, 0: 119}),
        (8, 249, {8: 249}),
    ]
    for payload, arrival_second, history in steps:
        ingest.load_feed(
            store,
            make_df(
                spark,
                [(payload, "a", str(payload), arrival_second * SECOND)],
                FEED_SCHEMA,
            ),
        )
        assert_same_rows(
            unroll_ring(store.tables()),
            [(t * SECOND, str(p), "a") for p, t in history.items()],
        )
    assert len(store.snapshot().paths("readings")) <= 3


@pytest.mark.parametrize(
    "name", ["ingest_batch", "archive_evicted_slots", "ingest_legacy_rules"]
)
def test_small_random_rings_match_brute_force(spark, make_fleet, name):
    rng = random.Random(7)
    tables = {
        table: []
        for table in (
            "devices",
            "device_metadata",
            "ring_cursors",
            "ring_slots",
            "feed",
        )
    }
    for devid in range(1500):
        numrows, arrival_ts = rng.randint(1, 7), 0
        tables["devices"].append((devid, "s", str(devid)))
        tables["device_metadata"].append((devid, devid, numrows, 10))
        tables["ring_cursors"].append((devid, rng.randint(-2, numrows + 9), devid, 0))
        tables["ring_slots"] += [
            (rrid, devid, f"[{rrid}]") for rrid in range(-1, 18) if rng.random() < 0.9
        ]
        for _ in range(rng.randrange(7)):
            arrival_ts += rng.choice([0, 5, 10, 10, 20, rng.randrange(200)]) * SECOND
            seq = len(tables["feed"])
            tables["feed"].append(
                (seq, str(devid), rng.choice([None, str(seq)]), arrival_ts)
            )
    fleet = make_fleet(**tables)
    assert_same_rows(
        getattr(loading, name)(spark, fleet.path),
        list(getattr(brute_force, name)(fleet)),
    )


def test_incremental_loads_match_full_load_and_are_idempotent(store, feed, odd_fleet):
    tied_seqs = sorted(
        row["seq"] for row in odd_fleet.feed if row["arrival_ts"] == START + 2 * DAY
    )
    in_first_batch = expr(
        f"(unix_micros(arrival_ts), seq + 0) < ({START + 2 * DAY}, {tied_seqs[len(tied_seqs) // 2]})"
    )
    assert ingest.load_feed(store, feed.filter(in_first_batch)) and ingest.load_feed(
        store, feed.filter(~in_first_batch)
    )
    version = store.snapshot().version
    assert not ingest.load_feed(store, feed.filter(in_first_batch).repartition(3))
    assert store.snapshot().version == version
    assert_same_rows(
        unroll_ring(store.tables()), brute_force.loaded(odd_fleet).history()
    )
    quarantined_df = store.read("quarantine").drop("source", "record_no", "origin")
    assert_same_rows(quarantined_df, brute_force.ingest_rejects(odd_fleet))


def test_uncommitted_load_is_invisible_and_retried(store, feed, odd_fleet):
    days = backlog.split_backlog_by_day(feed)
    backlog.load_backlog(store, days[:-2])
    history_before = collect_rows(unroll_ring(store.tables()))
    assert backlog.stage_day(store, days[-2]) is not None
    assert_same_rows(unroll_ring(store.tables()), history_before)
    backlog.load_backlog(store, backlog.split_backlog_by_day(feed))
    assert_same_rows(
        unroll_ring(store.tables()), brute_force.loaded(odd_fleet).history()
    )
    quarantined_df = store.read("quarantine").drop("source", "record_no", "origin")
    assert_same_rows(quarantined_df, brute_force.ingest_rejects(odd_fleet))


def test_second_backlog_for_same_day_is_not_skipped(spark, store):
    for seq in (1, 2):
        days = backlog.split_backlog_by_day(
            make_df(spark, [(seq, "attic", "{}", START + DAY + seq)], FEED_SCHEMA)
        )
        receipts = backlog.load_backlog(store, days)
    assert receipts.count() == 2


def test_compaction_drops_only_expired_readings(store, feed, odd_fleet):
    ingest.load_feed(store, feed, ingest.LoadOptions(keep_expired=True))
    assert store.read("readings").count() == len(brute_force.assign_slots(odd_fleet))
    maintenance.compact_readings(store)
    version = store.snapshot().version
    maintenance.compact_readings(store)
    assert store.snapshot().version == version
    assert store.read("readings").count() == len(
        list(brute_force.apply_retention(odd_fleet))
    )
    assert_same_rows(
        unroll_ring(store.tables()), brute_force.loaded(odd_fleet).history()
    )


def test_ingest_continues_after_merging_readings_into_slots(store, feed, odd_fleet):
    in_first_batch = unix_micros("arrival_ts") < START + 2 * DAY
    ingest.load_feed(store, feed.filter(in_first_batch))
    maintenance.merge_readings_into_slots(store)
    assert store.read("readings").isEmpty()
    ingest.load_feed(store, feed.filter(~in_first_batch))
    assert_same_rows(
        unroll_ring(store.tables()), brute_force.loaded(odd_fleet).history()
    )


def test_archiving_is_idempotent(spark, odd_fleet, tmp_path):
    loading.archive_evicted_slots(spark, odd_fleet.path, tmp_path)
    rerun_df = loading.archive_evicted_slots(spark, odd_fleet.path, tmp_path)
    assert_same_rows(rerun_df, brute_force.archive_evicted_slots(odd_fleet))


def test_captures_rejected_by_parsing_or_validation_are_quarantined(
    spark, store, odd_fleet
):
    ingest.load_captures(store, read_table(spark, odd_fleet.path, "captures"))
    reference_store = brute_force.Store(odd_fleet)
    reasons = [
        (
            *row["seq"],
            reference_store.refusal(row) if row["outcome"] == "ok" else row["outcome"],
        )
        for row in brute_force.split_capture_records(odd_fleet)
    ]
    quarantined_df = store.read("quarantine").select("seq", "record_no", "reason")
    assert_same_rows(quarantined_df, [row for row in reasons if row[2]])


def test_replay_moves_rows_from_quarantine_to_rings(spark, store, feed, odd_fleet):
    ingest.quarantine_rejects(store, feed)
    onboarding.register_devices(
        store, read_table(spark, odd_fleet.path, "device_requests")
    )
    outcomes = dict(
        collect_rows(ingest.replay_quarantine(store).select("seq", "outcome"))
    )
    reasons = {
        row[0]: row[-1] for row in brute_force.ingest_rejects(odd_fleet)
    } | outcomes
    remaining = [(seq, reason) for seq, reason in reasons.items() if reason != "loaded"]
    assert_same_rows(store.read("quarantine").select("seq", "reason"), remaining)

    latest_ts = max(row.ts for row in odd_fleet.sound_rows if row.devname == "new")
    assert (
        max(collect_rows(unroll_ring(store.tables()).filter("devname = 'new'")))[0]
        == latest_ts
    )
    version = store.snapshot().version
    ingest.replay_quarantine(store)
    assert store.snapshot().version == version


def test_log_merge_is_order_independent_and_idempotent(
    spark, feed, odd_fleet, tmp_path
):
    catalog = Catalog(spark, tmp_path)
    for batch_id in (2, 0, 2, 1):
        logbook.merge_into_log(catalog, feed.filter(col("seq") % 3 == batch_id))
    assert_same_rows(logbook.read_log(catalog), brute_force.reading_log(odd_fleet))
    assert catalog.read("quarantine").count() == len(odd_fleet.feed) - len(
        odd_fleet.sound_rows
    )


@pytest.mark.parametrize(
    ("session", "with_payloads"), [("spark", 1), ("crowded_spark", 2)]
)
def test_load_scans_payloads_once_each_for_skewed_and_non_skewed_devices(
    request, odd_fleet, tmp_path, session, with_payloads
):
    spark = request.getfixturevalue(session)
    store = inputs.open_working_store(spark, odd_fleet.path, tmp_path)
    with executed_plans(spark) as plans:
        ingest.load_feed(store, read_table(spark, odd_fleet.path, "feed"))
    scans = [
        scan
        for plan in plans
        for scan in set(
            re.findall(r"/feed.parquet\]\n(?:Pushed.*\n)?ReadSchema.*", plan)
        )
    ]
    assert sum("datastring" in scan for scan in scans) == with_payloads
    assert session == "crowded_spark" or len(scans) == 2


def test_each_readings_file_contains_one_day(store, feed):
    ingest.load_feed(store, feed)
    files = Path(store.snapshot().paths("readings")[0]).rglob("*.parquet")
    days_per_file = [
        {
            ts // DAY
            for (ts,) in collect_rows(pq.read_table(file, columns=["arrival_ts"]))
        }
        for file in files
    ]
    assert len(days_per_file) > 1 and {len(days) for days in days_per_file} == {1}


def test_backfill_is_insert_only_and_idempotent(spark, store, feed, odd_fleet):
    ingest.load_feed(store, feed)
    lines_df = read_table(spark, odd_fleet.path, "feed_lines")
    expected = brute_force.loaded(odd_fleet)
    filled_df = maintenance.backfill_rings(store, lines_df).filter("outcome = 'filled'")
    for devid, rrid, payload in collect_rows(
        filled_df.select("devid", "rrid", "datastring")
    ):
        expected.rings[devid].slots[rrid] = {payload}
    assert expected.history() > brute_force.loaded(odd_fleet).history()
    assert (
        maintenance.backfill_rings(store, lines_df)
        .filter("outcome = 'filled'")
        .isEmpty()
    )
    assert_same_rows(unroll_ring(store.tables()), expected.history())
    rejected = [
        (line[0], line[-1])
        for line in brute_force.load_feed_lines(odd_fleet)
        if line[-1] != "staged"
    ]
    assert_same_rows(
        store.read("quarantine").filter("source = 'standby'").select("seq", "reason"),
        rejected,
    )


def test_legacy_cursor_overflow_is_rejected(spark, make_fleet, tmp_path):
    cursor = (1, 2**31 - 5, 1, 0)
    fleet = make_fleet(
        devices=[(1, "s", "a")], device_metadata=[(1, 1, 6, 10)], ring_cursors=[cursor]
    )
    store = inputs.open_working_store(spark, fleet.path, tmp_path)
    maintenance.replay_under_legacy_rules(
        store, make_df(spark, [(1, "a", "{}", 1000 * SECOND)], FEED_SCHEMA)
    )
    assert collect_rows(store.read("refused_cursors")) == [
        (1, 2**31 + 89, 1, 1000 * SECOND, "cursor_overflow")
    ]
    assert collect_rows(store.tables().cursors)[0][:4] == cursor
