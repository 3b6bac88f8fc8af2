"""Tests for status event extraction, using cases small enough to verify by hand."""

import json

import pytest

from fleetring.operators.legacy import build_legacy_status_events
from fleetring.operators.status import status_events
from tests.comparing import assert_same_rows, make_df

HISTORY_SCHEMA = "updatetime timestamp, datastring string, devname string"
FAN_MASKS = {"fan": 1}


def readings(statuses, masks, devname="a", start=0):
    def build_payload(status):
        return (
            status
            if isinstance(status, str)
            else json.dumps({"status": status, "status masks": masks})
        )

    return [
        (start + 10 * n, build_payload(status), devname)
        for n, status in enumerate(statuses)
    ]


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        pytest.param(
            readings([1, 0, 3, 2, 11, 4, 26], {"fan": 1, "heat": 2, "link": 12}),
            [
                ("fan", 20, 30, "0x3"),
                ("heat", 20, 50, "0x3"),
                ("fan", 40, 50, "0xb"),
                ("link", 40, None, "0xb"),
                ("heat", 60, None, "0x1a"),
            ],
            id="three states",
        ),
        pytest.param(
            readings([0, 1, None, 0, 1, 0], FAN_MASKS),
            [("fan", 10, 50, "0x1"), ("fan", 40, 50, "0x1")],
            id="a null status hides an end",
        ),
        pytest.param(
            readings([0, '{"status":1}', 1], FAN_MASKS),
            [("fan", 20, None, "0x1")],
            id="no masks",
        ),
        pytest.param(
            readings([0, -1], FAN_MASKS | {"top": -(2**63)}),
            [("fan", 10, None, "0xffffffffffffffff")],
            id="the sign bit is never active",
        ),
    ],
)
def test_extracts_status_events(spark, history, expected):
    assert_same_rows(
        status_events(make_df(spark, history, HISTORY_SCHEMA)).drop("devname"), expected
    )


def test_only_legacy_view_compares_readings_across_devices(spark):
    history_df = make_df(
        spark,
        readings([0, 0, 0], FAN_MASKS) + readings([1, 1, 1], FAN_MASKS, "b", start=5),
        HISTORY_SCHEMA,
    )
    assert status_events(history_df).isEmpty()
    assert_same_rows(
        build_legacy_status_events(history_df),
        [("fan", ts, None, "0x1", "b") for ts in (5, 15, 25)],
    )
