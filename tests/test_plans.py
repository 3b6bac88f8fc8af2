"""Tests that compare every plan with an exact result against its brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from fleetring.plans import all_plans
from tests.brute_force import basics, health, live, series, states, steps, store
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_fleet import shift_times_and_ids, make_edge_case_tables, write_tables

PLANS = all_plans()
BRUTE_FORCE = {
    name: reference_fn
    for module in (store, series, states, health, live, steps)
    for name, reference_fn in vars(module).items()
    if name in PLANS
}
# Indexes of JSON columns whose formatting may differ, and tolerances for numerical solver results.
JSON_COLUMN = {"validate_payloads": 3, "merge_histories": 2, "with_status_masks": 3}
TOLERANCE = {"sensor_offsets": 1e-6}


@pytest.fixture(scope="module")
def scenarios(spark, crowded_spark, odd_fleet, data_root, tmp_path_factory):
    def build_fleet(tables):
        return basics.Fleet(write_tables(tmp_path_factory.mktemp("fleet"), tables))

    return {
        "odd": (spark, odd_fleet),
        "odd_in_blocks": (
            crowded_spark,
            build_fleet(shift_times_and_ids(make_edge_case_tables(seed=2))),
        ),
        "sample": (spark, basics.Fleet(data_root / "sf0.001")),
        "empty": (spark, build_fleet({})),
    }


@pytest.fixture(scope="module")
def results(request, scenarios):
    """Yield a future with the rows of each selected plan. Small jobs mostly wait, so they run concurrently."""
    view_lock = Lock()

    def run_plan(scenario, name):
        session, fleet = scenarios[scenario]
        # Views are shared within a session, so only one scenario may publish them at a time.
        with view_lock if name.endswith("_views") else nullcontext():
            return collect_rows(PLANS[name](session, fleet.path))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["scenario"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", BRUTE_FORCE)
@pytest.mark.parametrize("scenario", ["odd", "odd_in_blocks", "sample", "empty"])
def test_plan_matches_brute_force(results, scenarios, scenario, name):
    rows = results[scenario, name].result()
    if json_index := JSON_COLUMN.get(name):
        values = [
            row[json_index] and basics.canonical(basics.parse(row[json_index]))
            for row in rows
        ]
        rows = [
            (*row[:json_index], value, *row[json_index + 1 :])
            for row, value in zip(rows, values)
        ]
    assert_same_rows(
        rows, list(BRUTE_FORCE[name](scenarios[scenario][1])), TOLERANCE.get(name, 1e-9)
    )


@pytest.mark.parametrize("name", [name for name in PLANS if name not in BRUTE_FORCE])
@pytest.mark.parametrize("scenario", ["odd_in_blocks", "empty"])
def test_approximate_plan_handles_edge_cases_and_empty_input(results, scenario, name):
    rows = results[scenario, name].result()
    assert bool(rows) == (scenario != "empty")
    assert all(
        abs(value) < float("inf")
        for row in rows
        for value in row
        if isinstance(value, float)
    )
