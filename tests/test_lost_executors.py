"""Tests that results stay correct when shuffle output is lost mid-job, as on executor failure."""

import random
import threading

import pytest

from fleetring.plans import all_plans
from tests.brute_force import series, store
from tests.comparing import assert_same_rows


@pytest.fixture
def losses(spark):
    """Repeatedly unregister all shuffle output in the background to force stage recomputation."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    rng = random.Random(13)

    def drop_shuffle_output():
        for _ in range(20):
            if not stop_event.wait(rng.uniform(0.3, 1.0)):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    "rule", [store.ingest_batch, store.export_sorted_metrics, series.smooth_series]
)
def test_plan_recovers_from_lost_shuffle_output(crowded_spark, odd_fleet, losses, rule):
    assert_same_rows(
        all_plans()[rule.__name__](crowded_spark, odd_fleet.path), rule(odd_fleet)
    )
