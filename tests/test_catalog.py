"""Tests for atomic commits, upserts and scratch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from fleetring.scale.scratch import materialize, scratch_scope, get_shared_folder
from fleetring.sources import catalog as catalog_module
from fleetring.sources.catalog import Catalog
from tests.comparing import assert_same_rows, make_df


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, tmp_path)


def test_multi_table_changes_become_visible_atomically_on_commit(spark, catalog):
    old_snapshot = (
        catalog.begin()
        .replace("a", spark.range(1))
        .replace("b", spark.range(2))
        .commit()
    )
    txn = (
        catalog.begin().append("a", spark.range(3)).replace("b", spark.range(5)).write()
    )
    assert [catalog.read(name).count() for name in "ab"] == [1, 2]
    txn.commit()
    assert [catalog.read(name).count() for name in "ab"] == [4, 5]
    assert [old_snapshot.read(name).count() for name in "ab"] == [1, 2]


def test_failed_write_commits_nothing(spark, catalog):
    failing_df = spark.range(3).filter(assert_true(col("id") < 2).isNull())
    with pytest.raises(PySparkException):
        catalog.begin().replace("sound", spark.range(1)).replace(
            "failing", failing_df
        ).commit()
    assert catalog.snapshot().tables == {}


def test_second_concurrent_commit_fails(spark, catalog):
    first_txn, second_txn = (
        catalog.begin().replace("a", spark.range(n)) for n in (1, 2)
    )
    first_txn.commit()
    with pytest.raises(catalog_module.ConcurrentCommitError):
        second_txn.commit()
    assert catalog.read("a").count() == 1


def test_resolves_latest_version_and_rejects_duplicate_claims(catalog):
    for version in range(1, 20):
        txn = catalog.begin()
        assert txn.claim(f"work {version // 2}") == (version == 1 or version % 2 == 0)
        txn.commit()
        assert catalog.snapshot().version == version


def test_compacts_small_appends_without_rewriting_large_folder(
    spark, catalog, monkeypatch
):
    monkeypatch.setattr(catalog_module, "MAX_FOLDERS", 3)
    (large_folder,) = (
        catalog.begin().append("a", spark.range(100_000)).commit().paths("a")
    )
    catalog.begin().hide("a", "id >= 1").commit()
    for _ in range(5):
        paths = catalog.begin().append("a", spark.range(0, 2, 1, 1)).commit().paths("a")
        assert len(paths) <= 3 and paths[0] == large_folder
    assert_same_rows(catalog.read("a"), [(0,)] * 6 + [(1,)] * 5)


def test_committed_claims_are_stored_outside_manifest(catalog, tmp_path):
    for i in range(30):
        txn = catalog.begin()
        assert txn.claim(f"work {i}")
        txn.commit()
    assert not catalog.begin().claim("work 0")
    assert (
        len({manifest.stat().st_size for manifest in tmp_path.glob("_commits/*.json")})
        == 1
    )


def test_unused_folders_lists_only_replaced_and_abandoned_folders(spark, catalog):
    replaced_snapshot = catalog.begin().replace("a", spark.range(1)).commit()
    abandoned_snapshot = catalog.begin().append("a", spark.range(2)).preview()
    catalog.save("a", spark.range(3))
    catalog.begin().append("a", spark.range(4)).write()
    assert sorted(catalog.unused_folders()) == abandoned_snapshot.paths("a")
    assert replaced_snapshot.read("a").count() == 1


def test_append_rejects_schema_mismatch(spark, catalog):
    catalog.save("a", spark.range(1))
    with pytest.raises(ValueError, match="bigint"):
        catalog.begin().append("a", spark.range(1).selectExpr("string(id) AS id"))


def test_compaction_preserves_upserts_and_deletes(spark, catalog, monkeypatch):
    monkeypatch.setattr(catalog_module, "MAX_FOLDERS", 3)
    expected = {}
    for step in range(7):
        upsert_rows = [(step % 4, step), (None, step)]
        deleted_keys = [(step % 3,)]
        deletes_df = make_df(spark, deleted_keys, "key int")
        catalog.begin().upsert(
            "t", make_df(spark, upsert_rows, "key int, n int"), ["key"], deletes_df
        ).commit()
        expected.pop(step % 3, None)
        expected.update(upsert_rows)
        assert_same_rows(catalog.read("t"), list(expected.items()))
        assert len(catalog.snapshot().paths("t")) <= 3


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(1)))
        assert inner_file.exists() and inner_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
