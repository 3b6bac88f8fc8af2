"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import contextlib
import io
import re

import pytest

from fleetring.operators.metrics import metrics
from fleetring.plans import health, inputs, learning, series, states, store
from fleetring.scale.blocks import BLOCK_ROWS_SETTING, Blocks
from fleetring.sources.tables import read_table


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_flattening_avoids_shuffle_and_parses_json_once(spark, odd_fleet):
    flat_df = metrics(
        read_table(spark, odd_fleet.path, "feed").withColumnRenamed(
            "arrival_ts", "updatetime"
        )
    )
    assert "Exchange" not in get_plan_operators(flat_df)
    assert (
        get_physical_plan(flat_df).count("from_json(")
        == get_physical_plan(flat_df).count("parseJson(")
        == 1
    )


@pytest.mark.parametrize(
    "plan",
    [
        series.moving_averages,
        series.smooth_series,
        states.device_incidents,
        health.stuck_sensors,
    ],
)
def test_non_skewed_devices_use_one_shuffle_and_no_python_udfs(spark, odd_fleet, plan):
    operators = get_plan_operators(plan(spark, odd_fleet.path))
    assert operators.count("Exchange") == 1
    assert not [name for name in operators if "Python" in name]


@pytest.mark.parametrize(
    "plan",
    [
        store.status_events,
        series.panel_series,
        states.state_follow_ups,
        health.daily_completeness,
    ],
)
def test_plan_avoids_cartesian_and_nested_loop_joins(crowded_spark, odd_fleet, plan):
    operators = get_plan_operators(plan(crowded_spark, odd_fleet.path))
    assert (
        "CartesianProduct" not in operators
        and "BroadcastNestedLoopJoin" not in operators
    )


def test_device_filter_is_pushed_down_to_scan(spark, odd_fleet):
    events_df = (
        inputs.load_reading_log(spark, odd_fleet.path)
        .events()
        .filter("devname = 'attic'")
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(devname,attic\)", get_physical_plan(events_df)
    )


def test_unused_payload_column_is_pruned_from_scans_and_shuffles(spark, odd_fleet):
    assert "datastring" not in get_physical_plan(
        health.late_arrival_report(spark, odd_fleet.path)
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*",
        get_physical_plan(inputs.load_validated_feed(spark, odd_fleet.path)),
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "datastring" in columns
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, odd_fleet):
    assert (
        get_plan_operators(series.top_devices(spark, odd_fleet.path)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_correlations_use_one_shuffle_for_non_skewed_devices_despite_skew(
    crowded_spark, odd_fleet
):
    plan_tree = (
        series.metric_correlations(crowded_spark, odd_fleet.path)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    non_skewed_branch = [
        line for line in plan_tree.splitlines() if line.startswith("   :")
    ]
    assert sum("Exchange hashpartitioning" in line for line in non_skewed_branch) == 1


@pytest.mark.parametrize(
    "plan", [learning.predict_state_onset, learning.explain_incidents]
)
def test_models_materialize_only_skewed_devices_for_windows(
    spark, odd_fleet, monkeypatch, plan
):
    def spy_share(blocks, df, original_share=Blocks.share):
        shared_df = original_share(blocks, df)
        if shared_df is not df and "devname" in df.columns:
            materialized_devices.update(
                name for (name,) in shared_df.select("devname").distinct().collect()
            )
        return shared_df

    materialized_devices = set()
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, 400)
    monkeypatch.setattr(Blocks, "share", spy_share)
    plan(session, odd_fleet.path)
    assert materialized_devices == {"default"}
