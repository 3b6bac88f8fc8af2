"""Tests for store creation, device registration, maintenance and publishing."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetring.jobs import creation, ingest, maintenance, onboarding, publishing
from fleetring.operators.audit import audit_store
from fleetring.operators.history import unroll_ring
from fleetring.operators.rings import densify_rings
from fleetring.plans import inputs, series, steps
from fleetring.plans import store as plans
from fleetring.schemas import STORE_TABLE_SCHEMAS
from fleetring.sources.catalog import Catalog
from fleetring.sources.store import RingStore
from fleetring.sources.tables import read_table
from tests.brute_force import store as brute_force
from tests.brute_force.basics import nulls_last_key
from tests.comparing import assert_same_rows, make_df, collect_rows


@pytest.fixture
def store(spark, odd_fleet, tmp_path):
    return inputs.open_working_store(spark, odd_fleet.path, tmp_path)


@pytest.fixture
def requests(spark, odd_fleet):
    return read_table(spark, odd_fleet.path, "device_requests")


def test_create_store_is_idempotent(spark, odd_fleet, tmp_path):
    assert creation.open_store(spark, tmp_path).read("ring_slots").columns == [
        "rrid",
        "devid",
        "datastring",
    ]
    for _ in range(2):
        summary_df = plans.create_store(spark, odd_fleet.path, tmp_path)
        assert_same_rows(summary_df, brute_force.create_store(odd_fleet))
        assert RingStore(spark, tmp_path).snapshot().version == 2


@pytest.mark.parametrize(
    ("name", "rows", "schema", "complaint"),
    [
        (
            "devices",
            [(2, "s", "a"), (2, "t", "b")],
            STORE_TABLE_SCHEMAS["devices"],
            "devid 2 is repeated",
        ),
        (
            "devices",
            [(1, "t", "b")],
            STORE_TABLE_SCHEMAS["devices"],
            "devid 1 is repeated",
        ),
        (
            "device_metadata",
            [(1, 1, None, 10)],
            STORE_TABLE_SCHEMAS["device_metadata"],
            "numrows is null",
        ),
        (
            "ring_slots",
            [("1", 1, "{}")],
            "rrid string, devid bigint, datastring string",
            "must be",
        ),
    ],
)
def test_import_rejects_constraint_and_schema_violations(
    spark, tmp_path, name, rows, schema, complaint
):
    store = creation.open_store(spark, tmp_path)
    devices_df = make_df(spark, [(1, "s", "a")], STORE_TABLE_SCHEMAS["devices"])
    creation.import_tables(store, {"devices": devices_df}, "first")
    with pytest.raises(creation.InvalidInputError, match=complaint):
        creation.import_tables(store, {name: make_df(spark, rows, schema)}, "second")
    assert store.snapshot().version == 2


def test_registration_allocates_empty_ring_per_device(store, requests):
    registered_df = onboarding.register_devices(store, requests).filter(
        "outcome = 'registered'"
    )
    tables = store.tables()
    rings_df = tables.rings.join(registered_df, "devid", "left_semi")
    assert_same_rows(
        rings_df.select(
            "devid", "dmid", "rrcid", "numrows", "cursor_rrid", "cursor_time"
        ),
        registered_df.select(*onboarding.ALLOCATED_COLUMNS),
    )
    ring_sizes = collect_rows(registered_df.select("devid", "numrows"))
    expected = [
        (devid, rrid + 1, None)
        for devid, numrows in ring_sizes
        for rrid in range(numrows)
    ]
    assert_same_rows(
        densify_rings(tables).join(registered_df, "devid", "left_semi"), expected
    )
    assert collect_rows(store.read("ring_slots_leftovers")) == [
        (2, min(ring_sizes)[0], "{}")
    ]


def test_registration_is_append_only(store, requests):
    initial_snapshot = store.snapshot()
    onboarding.register_devices(store, requests)
    assert all(
        set(initial_snapshot.paths(name)) <= set(store.snapshot().paths(name))
        for name in STORE_TABLE_SCHEMAS
    )


def test_clean_store_is_idempotent_and_archives_removed_rows_once(store, odd_fleet):
    maintenance.clean_store(store)
    assert collect_rows(maintenance.clean_store(store).select("action").distinct()) == [
        ("kept",)
    ]
    removed_df = store.read("removed_rows").select(
        "table_name", "row_id", "devid", "rrid", "datastring", "action"
    )
    assert_same_rows(
        removed_df,
        [
            row
            for row in brute_force.clean_store(odd_fleet)
            if row[-1] not in ("kept", "wrapped")
        ],
    )
    before = brute_force.unroll_ring(odd_fleet)
    after = set(collect_rows(unroll_ring(store.tables())))
    assert after < before and {row[::2] for row in after} == {
        row[::2] for row in before
    }


def test_registration_is_idempotent(store, requests):
    onboarding.register_devices(store, requests)
    devices = collect_rows(store.read("devices"))
    assert (
        onboarding.register_devices(store, requests)
        .filter("outcome = 'registered'")
        .isEmpty()
    )
    assert_same_rows(store.read("devices"), devices)


def test_repair_completes_registrations_and_is_idempotent(store, odd_fleet):
    n_added_slots = (
        onboarding.repair_registrations(store)
        .filter("table_name = 'ring_slots'")
        .count()
    )
    assert (
        store.read("ring_slots").count()
        == len(odd_fleet.table("ring_slots")) + n_added_slots
    )
    assert (
        audit_store(store.tables())
        .filter("problem IN ('no_cursor', 'missing_slots')")
        .isEmpty()
    )
    assert onboarding.repair_registrations(store).isEmpty()


def test_resize_changes_only_requested_rings(store, requests, odd_fleet):
    resized_rows = collect_rows(maintenance.resize_rings(store, requests))
    expected = brute_force.Store(odd_fleet)
    for devid, _, _, numrows, interval_s in resized_rows:
        ring = expected.rings[devid]
        ring.numrows, ring.interval_s, ring.rrid = numrows, interval_s, 1
        ring.slots = {row[1]: {row[2]} for row in resized_rows if row[0] == devid}
    assert_same_rows(unroll_ring(store.tables()), expected.history())


def test_restore_slots_is_idempotent(spark, store, odd_fleet):
    for _ in range(2):
        maintenance.restore_slots(
            store, read_table(spark, odd_fleet.path, "slot_writes")
        )
        slots_df = store.tables().slots.select("devid", "rrid", "datastring")
        assert_same_rows(
            slots_df, [row[:3] for row in brute_force.upsert_slots(odd_fleet)]
        )


def test_views_reflect_subsequent_loads(either_spark, odd_fleet, tmp_path):
    publishing.publish_views(
        inputs.open_working_store(either_spark, odd_fleet.path, tmp_path)
    )
    assert_same_rows(
        either_spark.sql("SELECT * FROM history"), brute_force.unroll_ring(odd_fleet)
    )
    ingest.load_feed(
        RingStore(either_spark, tmp_path),
        read_table(either_spark, odd_fleet.path, "feed"),
    )
    history = brute_force.loaded(odd_fleet).history()
    assert_same_rows(
        either_spark.sql("SELECT * FROM metrics"),
        brute_force.extract_history_metrics(history),
    )
    assert_same_rows(
        either_spark.sql("SELECT * FROM status_events"),
        brute_force.extract_history_events(history),
    )


def test_views_reflect_loads_from_another_process(spark, store, odd_fleet):
    publishing.publish_views(store)
    ingest_command = [
        sys.executable,
        "-m",
        "fleetring",
        "ingest_batch",
        odd_fleet.path,
        "--out-dir",
        store.folder.path,
    ]
    subprocess.run(
        ingest_command,
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=600,
    )
    assert_same_rows(
        spark.sql("SELECT * FROM history"), brute_force.loaded(odd_fleet).history()
    )
    assert store.snapshot().version == 2


def test_export_is_sorted_across_files_and_overwritten_on_rerun(
    spark, odd_fleet, tmp_path
):
    for _ in range(2):
        plans.export_sorted_metrics(spark, odd_fleet.path, tmp_path)
    (export_dir,) = Catalog(spark, tmp_path).snapshot().paths(publishing.EXPORT_TABLE)
    files = sorted(Path(export_dir).glob("*.parquet"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["sort_rank"].to_pylist()
    ]
    assert len(files) > 1
    assert ranks == sorted(
        row[0] for row in brute_force.export_sorted_metrics(odd_fleet)
    )


def test_rollups_are_overwritten_on_rerun(spark, odd_fleet, tmp_path):
    first_df, second_df = (
        series.metric_rollups(spark, odd_fleet.path, tmp_path) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)


@pytest.mark.parametrize(
    ("plan", "order"),
    [
        (steps.sort_history, [2, 0]),
        (steps.sort_metrics, [0, 1, 2, 3]),
        (steps.sort_status_events, [4, 1]),
    ],
)
def test_published_outputs_sort_nulls_last(spark, odd_fleet, plan, order):
    sort_keys = [
        nulls_last_key(*(row[i] for i in order))
        for row in collect_rows(plan(spark, odd_fleet.path))
    ]
    assert sort_keys == sorted(sort_keys)
