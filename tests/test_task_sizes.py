"""Tests that per-task input size and memory use stay bounded as the data grows."""

import json
import re

import pytest

from fleetring.jobs.ingest import load_feed
from fleetring.operators.decoding import FLAG_FIELDS
from fleetring.operators.history import build_history_blocks, get_timestamped_slots
from fleetring.plans import all_plans, inputs
from fleetring.scale.blocks import BLOCK_ROWS_SETTING, deduplicate_by_key
from tests.comparing import assert_same_rows, executed_plans, make_df, collect_rows
from tests.test_plans import BRUTE_FORCE

ROWS_PER_TASK = 100


@pytest.fixture
def run(spark, odd_fleet):
    """Return a function that runs a plan with tiny tasks and returns the physical plans of its queries.

    If ``exact`` is true, the output is also checked against the brute-force reference.
    """

    def capture_physical_plans(name, block_rows=10**6, exact=True, broadcast=True):
        session = spark.newSession()
        if not broadcast:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set(BLOCK_ROWS_SETTING, block_rows)
        session.conf.set("spark.fleetring.taskRows", ROWS_PER_TASK)
        with executed_plans(session) as plans:
            rows = collect_rows(all_plans()[name](session, odd_fleet.path))
        if exact:
            assert_same_rows(rows, list(BRUTE_FORCE[name](odd_fleet)))
        return "\n".join(plans)

    return capture_physical_plans


@pytest.mark.parametrize(
    "name",
    [
        "stream_cursors",
        "stream_ingest",
        "stream_metric_windows",
        "stream_status_events",
    ],
)
def test_streams_range_partition_batches_and_avoid_cache_scans(run, name):
    plans = run(name)
    assert "InMemoryTableScan" not in plans and "rangepartitioning(batch" in plans


def get_shuffle_partition_counts(plans, *keys):
    """Return the partition count of each shuffle on exactly these keys, or 1 if Spark may coalesce it."""
    columns_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    matches = re.findall(rf"hashpartitioning\({columns_pattern}(\d+)\), (\w+)", plans)
    return [
        int(n_partitions) if origin == "REPARTITION_BY_NUM" else 1
        for n_partitions, origin in matches
    ]


def test_outage_window_partitions_scale_with_hour_count(run, odd_fleet):
    partition_counts = get_shuffle_partition_counts(
        run("fill_long_outages", exact=False), "devname", "sensorname", "metric", "unit"
    )
    assert min(partition_counts) >= len(odd_fleet.feed) / ROWS_PER_TASK


@pytest.mark.parametrize(
    "name",
    [
        "status_edges",
        "pair_edges",
        "apply_retention",
        "backfill_rings",
        "ingest_batch",
        "ingest_to_status_events",
        "state_daily_duration",
        "mask_history",
    ],
)
def test_device_partitions_scale_with_row_count(run, odd_fleet, name):
    assert (
        max(get_shuffle_partition_counts(run(name), "devname"))
        >= len(odd_fleet.feed) / ROWS_PER_TASK
    )


def test_backlog_is_range_partitioned_by_day(run):
    assert "rangepartitioning(day" in run("ingest_resume")


def test_non_skewed_device_partitions_scale_with_row_count_under_skew(run):
    partition_counts = get_shuffle_partition_counts(
        run("fault_free_means", block_rows=400), "devname"
    )
    assert sum(n_partitions > 1 for n_partitions in partition_counts) >= 3


def test_merge_groups_payloads_only_for_conflicting_timestamps(run):
    last_plan = run("merge_histories", exact=False).rpartition("== Initial Plan ==")[2]
    assert last_plan.split()[0] == "Union"


def test_points_are_preaggregated_between_event_boundaries_before_ranking(run):
    assert not get_shuffle_partition_counts(
        run("metrics_during_events"), "devname", "sensorname", "metric", "unit"
    )


def test_signal_detection_does_not_shuffle_individual_points(run):
    assert not get_shuffle_partition_counts(
        run("explain_incidents", exact=False), "devname", "sensorname", "metric", "unit"
    )


def test_event_detection_skips_readings_with_unchanged_flags(spark, make_fleet):
    # Synthetic payloads built from (status word, mask) pairs for a single state.
    flags = [
        (0, 1),
        (0, 1),
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        ("null", 2),
        ("null", 2),
        (2, 2),
        (0, 2),
        (2, 2),
    ]
    payloads = (
        f'{{"status": {word}, "status masks": {{"hot": {mask}}}}}'
        for word, mask in flags
    )
    fleet = make_fleet(
        feed=[(seq, "attic", payload, seq) for seq, payload in enumerate(payloads)]
    )
    log = inputs.load_reading_log(spark, fleet.path)
    changes = log.flag_changes()
    assert sorted(row.seq for row in changes.readings().collect()) == [
        0,
        2,
        4,
        6,
        8,
        9,
        10,
    ]
    assert_same_rows(
        changes.events().select("start_time", "end_time"), [(2, 4), (10, None)]
    )
    assert_same_rows(changes.events(), log.events())


def test_skewed_devices_are_materialized_in_separate_files(spark, odd_fleet):
    def record_input_files(log):
        file_sets.append(set(log.rows.inputFiles()))
        return log.rows

    file_sets, session = [], spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, 400)
    inputs.load_reading_log(session, odd_fleet.path).pin(*FLAG_FIELDS).per_device(
        record_input_files
    )
    non_skewed_files, skewed_files = file_sets
    assert non_skewed_files and skewed_files and not non_skewed_files & skewed_files


def test_rollups_shuffle_each_device_once(run):
    shuffles = re.findall(
        r"Input .*\nArguments: hashpartitioning\(devname#\d+, \d+\)",
        run("metric_rollups"),
    )
    assert shuffles and all("sensors#" in shuffle for shuffle in shuffles)


def has_fixed_shuffle_partitions(plans, *keys):
    """Return whether there are shuffles on exactly these keys and Spark cannot coalesce any of them."""
    return min(get_shuffle_partition_counts(plans, *keys), default=0) > 1


def test_streamed_history_partitions_scale_with_row_count(run):
    plans = run("stream_ingest")
    assert has_fixed_shuffle_partitions(plans, "updatetime", "datastring", "devname")
    assert not get_shuffle_partition_counts(plans, "devid", "tick")


def test_deduplicate_by_key_handles_hot_keys(either_spark):
    unique_rows = [(None, "none"), *((seq, str(seq)) for seq in range(20))]
    df = make_df(
        either_spark,
        unique_rows * 2 + unique_rows[:2] * 100,
        "seq bigint, label string",
    )
    assert_same_rows(deduplicate_by_key(df, ["seq"]), unique_rows)


def get_payload_partition_counts(plans, *keys):
    """Like ``get_shuffle_partition_counts``, but only for shuffles that include the payload column."""
    return get_shuffle_partition_counts(
        "\n".join(re.findall(r"Input .*datastring#.*\nArguments: (.*)", plans)), *keys
    )


def test_batch_deduplication_partitions_scale_with_row_count(run):
    assert min(get_payload_partition_counts(run("stream_metric_windows"), "seq")) > 1


def test_streaming_event_partitions_scale_with_row_count(run):
    plans = run("stream_status_events")
    reading_shuffles = "\n".join(
        re.findall(r"Input .*masks?#.*\nArguments: (.*)", plans)
    )
    assert min(get_payload_partition_counts(plans, "seq")) > 1
    assert has_fixed_shuffle_partitions(
        reading_shuffles, "devname"
    ) and not get_shuffle_partition_counts(reading_shuffles, "devname", "state")


def test_write_and_compaction_partitions_scale_with_row_count(run):
    plans = run("apply_retention", block_rows=400)
    assert "rangepartitioning(arrival_ts" in plans
    assert (
        min(get_payload_partition_counts(plans, "devid")) > 1
        and min(get_payload_partition_counts(plans, "seq")) > 1
    )


def test_backfill_existing_slot_partitions_scale_with_row_count(run):
    plans = run("backfill_rings")
    assert (
        max(get_shuffle_partition_counts(plans, "devid", "digest")) > 1
        and max(get_shuffle_partition_counts(plans, "devid", "rrid")) > 1
    )


def test_skewed_device_edge_pairing_partitions_scale_with_row_count(run):
    assert has_fixed_shuffle_partitions(
        run("pair_edges", block_rows=400), "devname", "ts"
    )


def test_ingest_keeps_fixed_partitions_without_broadcast_join(spark, odd_fleet):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, 10**6)
    session.conf.set("spark.fleetring.taskRows", ROWS_PER_TASK)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 1000)
    with executed_plans(session) as plans:
        rows = collect_rows(all_plans()["ingest_batch"](session, odd_fleet.path))
    assert_same_rows(rows, list(BRUTE_FORCE["ingest_batch"](odd_fleet)))
    assert min(get_payload_partition_counts("\n".join(plans), "devname")) > 1
    assert has_fixed_shuffle_partitions("\n".join(plans), "devid", "rrid", "datastring")


def test_ingest_to_events_payload_partitions_scale_with_row_count(run):
    plans = run("ingest_to_status_events", block_rows=400)
    assert min(get_payload_partition_counts(plans, "seq", "record_no")) > 1
    assert max(get_payload_partition_counts(plans, "devid")) > 1


def test_skewed_device_duration_partitions_scale_with_row_count(run):
    assert has_fixed_shuffle_partitions(
        run("state_daily_duration", block_rows=400), "devname", "ts"
    )


def test_skewed_device_mask_partitions_scale_with_row_count(run):
    assert has_fixed_shuffle_partitions(
        run("mask_history", block_rows=400), "devname", "ts"
    )


@pytest.mark.parametrize("block_rows", [10**6, 400])
def test_slot_join_partitions_scale_with_row_count_without_broadcast(run, block_rows):
    plans = run("ingest_to_status_events", block_rows, broadcast=False)
    assert min(get_payload_partition_counts(plans, "devid")) > 1
    assert not get_payload_partition_counts(plans, "devid", "_salt")


def test_history_size_estimate_does_not_read_payloads(spark, odd_fleet, tmp_path):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, 10**6)
    store = inputs.open_working_store(session, odd_fleet.path, tmp_path)
    load_feed(store, inputs.feed(session, odd_fleet.path))
    tables = store.tables()
    with executed_plans(session) as plans:
        blocks = build_history_blocks(tables)
    assert plans and "datastring" not in "\n".join(plans)
    assert (
        blocks.n_rows
        >= get_timestamped_slots(tables).filter("devname IS NOT NULL").count()
        > 0
    )


def test_views_keep_fixed_partitions_without_broadcast_join(run):
    assert (
        min(
            get_payload_partition_counts(
                run("live_dashboard_views", broadcast=False), "devid"
            )
        )
        > 1
    )


def test_duration_aggregation_partitions_scale_with_row_count_under_skew(run):
    plans = run("state_daily_duration", block_rows=400)
    assert not get_shuffle_partition_counts(
        plans, "devname", "state", "day_index", "until_time"
    )
    assert (
        has_fixed_shuffle_partitions(plans, "devname", "state", "until_time")
        and max(get_shuffle_partition_counts(plans, "devname", "state")) > 1
    )


def test_skewed_device_mask_partitions_scale_with_flag_count_not_reading_count(
    spark, make_fleet
):
    n_readings, n_states = 150, 40
    # Synthetic payloads in which all masks change every 50 readings.
    masks_per_reading = (
        {f"state{bit}": 1 << (bit + seq // 50) for bit in range(n_states)}
        for seq in range(n_readings)
    )
    fleet = make_fleet(
        feed=[
            (seq, "default", json.dumps({"status masks": masks}), seq)
            for seq, masks in enumerate(masks_per_reading)
        ]
    )
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, ROWS_PER_TASK)
    session.conf.set("spark.fleetring.taskRows", ROWS_PER_TASK)
    with executed_plans(session) as plans:
        rows = collect_rows(all_plans()["mask_history"](session, fleet.path))
    assert_same_rows(rows, list(BRUTE_FORCE["mask_history"](fleet)))
    assert (
        max(
            get_shuffle_partition_counts(
                "\n".join(plans), "devname", "state", "_slice0"
            )
        )
        >= n_readings * n_states / ROWS_PER_TASK
    )
