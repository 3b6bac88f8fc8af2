"""Round trips through text files. The lines are made up for the tests."""

import os

import pytest

from fleetring.__main__ import main
from fleetring.jobs import collection, ingest
from fleetring.operators import framing
from fleetring.operators.history import unroll_ring
from fleetring.plans import inputs
from fleetring.sources import text
from fleetring.sources.catalog import Catalog
from fleetring.sources.tables import read_table
from fleetring.streaming.rings import stream_lines
from tests.brute_force import store as brute_force
from tests.brute_force.basics import SECOND
from tests.comparing import assert_same_rows, make_df, collect_rows


def write_file(path, content, second):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    os.utime(path, (second, second))


def test_feed_lines_round_trip(spark, tmp_path):
    records = [('{"a":\t"\\"q\\" C:\\\\t"}', "café "), (" µ\u2028 ", "'b'")]
    records += [(None, "a"), ("{}", None), ("", "")]
    text.write_feed(
        make_df(spark, records, "datastring string, devname string"),
        str(tmp_path / "lines"),
    )
    lines_df = framing.split_lines(text.read_feed(spark, str(tmp_path / "lines")))
    assert_same_rows(lines_df.select("datastring", "devname"), records)


def test_collected_lines_and_rejected_records_are_written_once(
    spark, odd_fleet, tmp_path
):
    output = Catalog(spark, tmp_path)
    for _ in range(2):
        collection.collect_captures(
            read_table(spark, odd_fleet.path, "captures"), output
        )
    expected = list(brute_force.collect_captures(odd_fleet))
    lines_df = text.read_feed(spark, collection.get_spool_path(output)).select(
        "raw_line"
    )
    rejected_df = output.read("refused_records").select(
        "capture_id", "record_no", "outcome"
    )
    assert_same_rows(lines_df, [row[5:] for row in expected if row[4] == "ok"])
    assert_same_rows(
        rejected_df, [(*row[:2], row[4]) for row in expected if row[4] != "ok"]
    )


def test_line_files_are_staged_in_modification_time_order(spark, odd_fleet, tmp_path):
    write_file(tmp_path / "spool/b.txt", "{}\tattic\n\nno tab\n", second=1)
    write_file(tmp_path / "spool/a.txt", "{\tattic\n\\N\tattic\n{}\tstranger", second=2)
    staging = Catalog(spark, tmp_path / "staging")
    devices_df = read_table(spark, odd_fleet.path, "devices")
    lines_df = collection.stage_lines(str(tmp_path / "spool"), devices_df, staging)
    outcomes = [
        "staged",
        "empty",
        "malformed",
        "invalid_json",
        "null_payload",
        "unknown_device",
    ]
    expected = [
        (n + 1, (n // 3 + 1) * SECOND, outcome) for n, outcome in enumerate(outcomes)
    ]
    assert_same_rows(lines_df.select("line_id", "arrival_ts", "outcome"), expected)
    assert collect_rows(
        staging.read("staged_lines").select("line_id", "datastring")
    ) == [(1, "{}")]
    assert staging.read("refused_lines").filter("raw_line IS NOT NULL").count() == 5


def test_capture_files_are_framed_and_tagged_with_device(spark, tmp_path):
    write_file(tmp_path / "devname=o'hare +café/1.raw", "1\r2\r\n\n3", second=1)
    write_file(tmp_path / "2.raw", "4\n", second=2)
    records_df = framing.tag_device(
        framing.frame_records(text.read_captures(spark, str(tmp_path)))
    )
    named_device_rows = [
        (1, "o'hare +café", *record)
        for record in [("1", "ok"), ("2", "ok"), ("3", "unterminated")]
    ]
    expected = [*named_device_rows, (2, "default", "4", "ok")]
    assert_same_rows(
        records_df.select("capture_id", "devname", "datastring", "outcome"), expected
    )


@pytest.fixture
def store(spark, make_fleet, tmp_path):
    """Return a store with a single device, ``a``, whose ring of one-second slots spans decades."""
    tables = {
        "devices": [(1, "s", "a")],
        "device_metadata": [(1, 1, 2**31 - 1, 1)],
        "ring_cursors": [(1, 1, 1, 0)],
    }
    return inputs.open_working_store(
        spark, make_fleet(**tables).path, tmp_path / "store"
    )


@pytest.mark.parametrize("kind", ["captures", "lines"])
def test_folders_with_identical_file_names_and_mtimes_each_load_once(
    spark, store, tmp_path, kind
):
    def load_folder(folder):
        if kind == "lines":
            return ingest.load_lines(store, str(tmp_path / folder))
        return ingest.load_captures(
            store, text.read_captures(spark, str(tmp_path / folder))
        )

    for folder in "12":
        write_file(
            tmp_path / folder / "devname=a/x",
            folder + "\ta" * (kind == "lines") + "\ncut off",
            second=5,
        )
    assert [load_folder(folder) for folder in "1212"] == [True, True, False, False]
    assert collect_rows(unroll_ring(store.tables())) == [(5 * SECOND, "2", "a")]
    reason = "malformed" if kind == "lines" else "unterminated"
    assert (
        collect_rows(store.read("quarantine").select("datastring", "reason"))
        == [("cut off", reason)] * 2
    )


def test_collected_captures_stream_into_rings_across_restarts(spark, store, tmp_path):
    output = Catalog(spark, tmp_path / "collected")
    for folder in "12":
        write_file(
            tmp_path / folder / "devname=a/x", f"{{\n0\n{folder}\ncut off", second=5
        )
    for folder, latest_payload in zip("1212", "1222"):
        collection.collect_captures(
            text.read_captures(spark, str(tmp_path / folder)), output
        )
        spool_path = collection.get_spool_path(output)
        stream_lines(
            spool_path, store, str(tmp_path / "checkpoint"), availableNow=True
        ).awaitTermination()
        assert max(collect_rows(unroll_ring(store.tables())))[1] == latest_payload
    assert (
        collect_rows(output.read("refused_records").select("datastring"))
        == [("cut off",)] * 2
    )
    assert_same_rows(
        store.read("quarantine").select("seq", "reason"),
        [(1, "invalid_json"), (4, "invalid_json")],
    )
    assert store.snapshot().version == 3


def test_cli_writes_result_to_parquet(spark, odd_fleet, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetring.__main__.build_session", lambda: spark)
    main(["unroll_ring", odd_fleet.path, "--result", str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), brute_force.unroll_ring(odd_fleet)
    )
