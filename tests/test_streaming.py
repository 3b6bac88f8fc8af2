"""Tests for streaming output between micro-batches and for handling of duplicates, replays and restarts."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetring.operators.history import unroll_ring
from fleetring.plans import inputs, live
from fleetring.schemas import FEED_SCHEMA, FEED_LINES_SCHEMA
from fleetring.sources import landing as landings
from fleetring.sources.catalog import Catalog, Transaction
from fleetring.sources.landing import read_landing
from fleetring.streaming import delivery, metrics, rings, status
from fleetring.streaming.batches import drain_and_stop, start_micro_batch_query
from tests.brute_force import live as brute_force
from tests.brute_force.basics import HOUR, SECOND
from tests.brute_force.store import load_feed_lines
from tests.comparing import make_arrow_table, assert_same_rows, collect_rows


class Landing:
    def __init__(self, folder: Path, schema: str = FEED_SCHEMA):
        folder.mkdir()
        self.folder = folder
        self.path = str(folder)
        self.schema = schema
        self.n_files = 0

    def drop(self, rows):
        self.n_files += 1
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / "_writing")
        (self.folder / "_writing").rename(self.folder / f"{self.n_files}.parquet")


@pytest.fixture
def landing(tmp_path):
    return Landing(tmp_path / "landing")


@pytest.fixture
def output(spark, tmp_path):
    return Catalog(spark, tmp_path / "output")


@pytest.fixture
def deliver(landing, tmp_path):
    """Return a function that writes rows to the landing zone and runs a stream from its checkpoint until caught up."""

    def write_and_process(start_query, catalog, rows, **lookups):
        landing.drop(rows)
        query = start_query(
            landing.path,
            catalog,
            str(tmp_path / "checkpoint"),
            availableNow=True,
            **lookups,
        )
        query.awaitTermination()

    return write_and_process


def make_overlapping_batches(fleet):
    """Split the feed into batches in delivery order, including an empty batch and redelivered rows."""
    rows = sorted(tuple(row.values()) for row in fleet.table("feed"))
    return [rows[:700], [], rows[100:200] + rows[650:]]


def test_ingest_applies_or_quarantines_each_row_exactly_once(
    spark, odd_fleet, tmp_path, deliver
):
    store = inputs.open_working_store(spark, odd_fleet.path, tmp_path / "store")
    for batch in make_overlapping_batches(odd_fleet):
        deliver(rings.stream_ingest, store, batch)
    assert store.snapshot().version == 3
    assert_same_rows(unroll_ring(store.tables()), brute_force.stream_ingest(odd_fleet))
    accepted_seqs = {
        row[0] for row in brute_force.stream_cursors(odd_fleet) if not row[3]
    }
    rejected_rows = [
        (row["seq"],) for row in odd_fleet.feed if row["seq"] not in accepted_seqs
    ]
    assert_same_rows(store.read("quarantine").select("seq"), rejected_rows)


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (rings.stream_cursors, "placements"),
        (status.stream_status_events, "status_events"),
        (metrics.stream_metric_windows, "metric_windows"),
        (metrics.stream_latest_values, "latest_values"),
        (delivery.stream_reporting_sessions, "sessions"),
    ],
)
def test_redelivery_and_restarts_do_not_change_output(
    spark, odd_fleet, output, deliver, start, table
):
    lookups = (
        {"rings": inputs.read_store_tables(spark, odd_fleet.path).rings}
        if table == "placements"
        else {}
    )
    for batch in make_overlapping_batches(odd_fleet):
        deliver(start, output, batch, **lookups)
    assert_same_rows(
        output.read(table), getattr(brute_force, start.__name__)(odd_fleet)
    )


def test_small_batches_have_low_write_amplification_on_large_fleet(
    spark, make_fleet, landing, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetring.sources.catalog.MAX_FOLDERS", 4)
    device_ids, n_batches = range(30_000), 10
    fleet = make_fleet(
        devices=[(n, "s", str(n)) for n in device_ids],
        device_metadata=[(n, n, 100, 10) for n in device_ids],
        ring_cursors=[(n, 1, n, 0) for n in device_ids],
    )
    store = inputs.open_working_store(spark, fleet.path, tmp_path / "store")
    for seq in range(n_batches):
        landing.drop([(seq, str(seq), "{}", 10 * SECOND)])
    rate_limited_source = landings.Landing(landing.path, max_files=1)
    rings.stream_ingest(
        rate_limited_source, store, str(tmp_path / "checkpoint"), availableNow=True
    ).awaitTermination()

    snapshot = store.snapshot()
    assert (
        snapshot.version == 1 + n_batches
        and max(len(snapshot.paths(name)) for name in snapshot.tables) <= 4
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "store").rglob("*.parquet")
        )
        < 20 * n_batches
    )
    assert_same_rows(
        unroll_ring(store.tables()),
        [(10 * SECOND, "{}", str(n)) for n in range(n_batches)],
    )


def test_redelivered_lines_are_flattened_or_rejected_once(spark, odd_fleet, output):
    for _ in range(2):
        metrics_df = live.stream_metrics(spark, odd_fleet.path, output.folder.path)
    assert_same_rows(metrics_df, brute_force.stream_metrics(odd_fleet))
    rejected_rows = [
        (row[0], row[-1]) for row in load_feed_lines(odd_fleet) if row[-1] != "staged"
    ]
    assert_same_rows(
        output.read("refused_lines").select("line_id", "outcome"), rejected_rows
    )


def test_batch_failing_after_commit_is_not_double_counted(output, deliver, monkeypatch):
    def commit_and_fail(txn, original_commit=Transaction.commit):
        original_commit(txn)
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", commit_and_fail)
        deliver(delivery.stream_reporting_sessions, output, [(1, "a", None, 0)])
    deliver(delivery.stream_reporting_sessions, output, [(2, "a", None, 5)])
    assert collect_rows(output.read("sessions")) == [("a", 0, 5, 2)]
    assert output.snapshot().version == 2


def test_batch_is_retried_on_commit_conflict(spark, output, deliver):
    def stage_batch(txn, batch_df):
        if txn.version == 1:
            output.save("other", spark.range(1))
        txn.append("seqs", batch_df.select("seq"))

    def start_query(landing, catalog, checkpoint, **trigger):
        return start_micro_batch_query(
            read_landing(spark, landing, FEED_SCHEMA),
            catalog,
            checkpoint,
            stage_batch,
            **trigger,
        )

    deliver(start_query, output, [(7, "a", None, 0)])
    assert [collect_rows(output.read(name)) for name in ("other", "seqs")] == [
        [(0,)],
        [(7,)],
    ]


def test_late_row_merges_two_sessions(output, deliver):
    deliver(
        delivery.stream_reporting_sessions,
        output,
        [(1, "a", None, 0), (3, "a", None, 4 * HOUR)],
    )
    assert output.read("sessions").count() == 2
    deliver(delivery.stream_reporting_sessions, output, [(2, "a", None, 2 * HOUR)])
    assert collect_rows(output.read("sessions")) == [("a", 0, 4 * HOUR, 3)]


def test_open_event_is_emitted_then_updated_with_end_time(landing, output, tmp_path):
    query = status.stream_status_events(
        landing.path, output, str(tmp_path / "checkpoint")
    )
    try:
        for seq, (status_word, end_times) in enumerate(
            [(0, []), (1, [None]), (1, [None]), (0, [3]), (0, [3])]
        ):
            landing.drop(
                [
                    (
                        seq,
                        "a",
                        json.dumps({"status": status_word, "status masks": {"fan": 1}}),
                        seq,
                    )
                ]
            )
            query.processAllAvailable()
            assert collect_rows(output.read("status_events")) == [
                ("a", "fan", 1, end, "0x1") for end in end_times
            ]
    finally:
        drain_and_stop(query)
    assert not query.isActive


def test_line_is_matched_to_arbitrarily_late_feed_rows(landing, output, tmp_path):
    lines_landing = Landing(tmp_path / "lines", FEED_LINES_SCHEMA)
    lines_landing.drop([(1, 10 * SECOND, "{}\ta")])
    query = delivery.stream_reconcile_lines(
        lines_landing.path, landing.path, output, str(tmp_path / "checkpoint")
    )
    expected_match_by_arrival = {
        10**7: (None, None),
        15: (1, -5.0),
        5: (1, -5.0),
        9: (3, 1.0),
    }
    try:
        for seq, (arrival_s, expected_match) in enumerate(
            expected_match_by_arrival.items()
        ):
            landing.drop([(seq, "a", "{}", arrival_s * SECOND)])
            query.processAllAvailable()
            assert collect_rows(
                output.read("reconciled_lines").select("seq", "lag_s")
            ) == [expected_match]
    finally:
        drain_and_stop(query)
