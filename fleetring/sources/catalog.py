"""A catalog of Parquet tables with atomic multi-table commits.

Data is only ever written to new folders. A commit then adds one small versioned manifest that
lists the folders of every table, and readers use the latest manifest. Uncommitted writes are
invisible. Concurrency is optimistic: if two writers start from the same version, the second fails.

    <root>/_commits/0000000007.json
    <root>/_claims/<digest of a committed idempotency key>
    <root>/<table>/<version>-<random>/part-*.parquet
"""

from __future__ import annotations

import bisect
import copy
import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import groupby

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from fleetring.functions.times import utc_day
from fleetring.sources.files import Folder
from fleetring.sources.tables import column_types, create_empty_table

# Maximum number of folders per table. The newest ones are compacted to stay within the limit.
MAX_FOLDERS = 16


class ConcurrentCommitError(RuntimeError):
    """Another writer committed after the transaction began. Nothing was changed; retry the transaction."""


class Catalog:
    """The tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit. Later commits don't affect it."""
        version = self._newest_version()
        if not version:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self, version, **json.loads(self.folder.read_text(_manifest_path(version)))
        )

    def begin(self) -> Transaction:
        return Transaction(self.snapshot())

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        return self.snapshot().read(name, schema)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, commit, and read the table back."""
        return self.begin().replace(name, df).commit().read(name)

    def unused_folders(self) -> list[str]:
        """List table folders that were replaced or never committed, for a cleanup job to remove.

        Queries on older snapshots may still be reading them.
        """
        snapshot = self.snapshot()
        return [
            f"{self.folder.path}/{name}/{folder}"
            for name, table in snapshot.tables.items()
            if self.folder.exists(name)
            for folder in self.folder.names(name)
            if folder < f"{snapshot.version + 1:010d}"
            and f"{name}/{folder}" not in table["folders"]
        ]

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids listing all manifests."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class Snapshot:
    """The tables at one version, with job progress markers (``marks``) and its own idempotency keys (``claims``)."""

    def __init__(
        self,
        catalog: Catalog,
        version: int,
        tables: dict,
        marks: dict,
        claims: Sequence[str] = (),
    ):
        self.catalog = catalog
        self.version = version
        self.tables = tables
        self.marks = marks
        self.claims = list(claims)

    def is_newest(self) -> bool:
        return not self.catalog.folder.exists(_manifest_path(self.version + 1))

    def paths(self, name: str) -> list[str]:
        """Return the paths of the folders that hold the table's Parquet files."""
        return [
            self.path_of(folder)
            for folder in self.tables.get(name, {}).get("folders", [])
        ]

    def path_of(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.catalog.folder.path}/{folder}"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. If ``schema`` is given, a table that doesn't exist reads as empty."""
        spark = self.catalog.spark
        if name not in self.tables:
            if schema is None:
                raise KeyError(f"{self.catalog.folder.path} has no table {name}")
            return create_empty_table(spark, schema)
        table = self.tables[name]
        if not table["folders"]:
            return create_empty_table(spark, table["schema"])
        df = self.scan(table, table["folders"])
        if "key" not in table:
            return df
        latest_df = (
            _get_latest_per_key(df, table["key"]) if table["folders"][1:] else df
        )
        return latest_df.drop("_version", "_deleted")

    def scan(self, table: dict, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table, applying each folder's soft-delete filter."""
        reader = self.catalog.spark.read.schema(table["schema"]).option(
            "recursiveFileLookup", "by_day" in table
        )
        groups = groupby(
            folders, lambda folder: table.get("filters", {}).get(folder, "true")
        )
        return reduce(
            DataFrame.union,
            (
                reader.parquet(*map(self.path_of, group)).filter(predicate)
                for predicate, group in groups
            ),
        )


class Transaction:
    """Staged changes to the tables of the ``base`` snapshot. Writes are deferred until ``write`` or ``commit``."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.version = base.version + 1
        self.marks = dict(base.marks)
        self._tables = copy.deepcopy(base.tables)
        self._claims: list[str] = []
        self._unwritten: dict[str, DataFrameWriter] = {}

    def claim(self, idempotency_key: str) -> bool:
        """Record an idempotency key for this transaction. Return False if it has already been committed.

        A manifest lists only its own claims. The next commit persists them under ``_claims``, so manifests don't grow.
        """
        digest = hashlib.sha256(idempotency_key.encode()).hexdigest()
        if digest in self.base.claims or self.base.catalog.folder.exists(
            f"_claims/{digest}"
        ):
            return False
        self._claims.append(digest)
        return True

    def new_folder(self, name: str) -> str:
        """Generate a unique folder name, relative to the catalog root."""
        return f"{name}/{self.version:010d}-{uuid.uuid4().hex[:12]}"

    def declare(self, name: str, schema: str, uris: Sequence[str] = ()) -> Transaction:
        """Create or replace a table, either empty or backed by existing Parquet data, which isn't copied."""
        self._tables[name] = {"schema": schema, "folders": list(uris)}
        return self

    def drop(self, name: str) -> Transaction:
        self._tables.pop(name, None)
        return self

    def replace(self, name: str, df: DataFrame) -> Transaction:
        return self.declare(name, _schema_to_ddl(df.schema)).append(name, df)

    def append(
        self,
        name: str,
        df: DataFrame,
        by_day: str | None = None,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Transaction:
        """Append rows whose column names and types match the table schema. Omitted columns read as null.

        With ``by_day``, data is partitioned by the UTC day of that column, so time filters skip whole files.
        ``prune`` may drop obsolete rows from existing folders during compaction.
        """
        table = self._tables.setdefault(
            name, {"schema": _schema_to_ddl(df.schema), "folders": []}
        )
        declared_types = column_types(table["schema"])
        if not set(df.dtypes) <= declared_types.items():
            raise ValueError(
                f"{name} is ({table['schema']}), not ({_schema_to_ddl(df.schema)})"
            )
        if by_day:
            table["by_day"] = by_day
        if len(table["folders"]) >= MAX_FOLDERS:
            self._add_folder(name, prune(self._take_newest(table)))
        self._add_folder(
            name,
            df.select(*(column for column in declared_types if column in df.columns)),
        )
        return self

    def hide(self, name: str, condition: str) -> Transaction:
        """Soft-delete the existing rows that match a SQL condition, without rewriting any files."""
        filters = self._tables[name].setdefault("filters", {})
        for folder in self._tables[name]["folders"]:
            filters[folder] = (
                f"{filters.get(folder, 'true')} AND ({condition}) IS NOT TRUE"
            )
        return self

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        delete: DataFrame | None = None,
    ) -> Transaction:
        """Delete the keys in ``delete``, then upsert ``df``, which must be unique by key.

        Only the changes are written. Readers resolve the latest row for each key (merge-on-read).
        """
        changes_df = df.withColumn("_deleted", lit(False))
        if self.base.paths(name) and delete is not None:
            tombstones_df = delete.select(*key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(
            name, changes_df.withColumn("_version", lit(self.version).cast("long"))
        )
        self._tables[name]["key"] = list(key)
        return self

    def write(self) -> Transaction:
        """Write the pending data of all changed tables in parallel. It stays invisible to readers until commit."""
        spark = self.base.catalog.spark
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(writer.parquet),
                    self.base.path_of(folder),
                )
                for folder, writer in self._unwritten.items()
            ]
        for future in futures:
            future.result()
        self._unwritten = {}
        return self

    def preview(self) -> Snapshot:
        """Write the pending changes and return the snapshot that committing now would produce."""
        self.write()
        return Snapshot(
            self.base.catalog,
            self.version,
            copy.deepcopy(self._tables),
            self.marks,
            self._claims,
        )

    def commit(self) -> Snapshot:
        """Publish all changes atomically. Raises ``ConcurrentCommitError`` if another writer committed first."""
        snapshot = self.preview()
        for digest in self.base.claims:
            snapshot.catalog.folder.make(f"_claims/{digest}")
        manifest = json.dumps(
            {
                "tables": snapshot.tables,
                "marks": snapshot.marks,
                "claims": snapshot.claims,
            },
            indent=1,
        )
        try:
            snapshot.catalog.folder.publish_text(_manifest_path(self.version), manifest)
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"version {self.version} was committed by another writer"
            ) from exc
        return snapshot

    def _add_folder(self, name: str, df: DataFrame) -> None:
        table = self._tables[name]
        folder = self.new_folder(name)
        table["folders"].append(folder)
        if "by_day" in table:
            self._unwritten[folder] = df.withColumn(
                "utc_day", utc_day(table["by_day"])
            ).write.partitionBy("utc_day")
        else:
            self._unwritten[folder] = df.write

    def _take_newest(self, table: dict) -> DataFrame:
        """Remove the newest folders from the table metadata and return their rows for compaction.

        Compaction is size-tiered: an older folder is included only once the newer ones together are at
        least as large, so a big folder isn't rewritten for small changes.
        """
        self.write()
        folders = table["folders"]
        spark = self.base.catalog.spark
        sizes = [
            Folder(spark, self.base.path_of(folder)).n_bytes() for folder in folders
        ]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        df = self.base.scan(table, folders[start:])
        for folder in folders[start:]:
            table.get("filters", {}).pop(folder, None)
        del folders[start:]
        return (
            _get_latest_per_key(df, table["key"], keep_removals=start > 0)
            if "key" in table
            else df
        )


def _manifest_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _get_latest_per_key(
    changes_df: DataFrame, key: Sequence[str], keep_removals: bool = False
) -> DataFrame:
    value_struct = struct(*(name for name in changes_df.columns if name not in key))
    latest_values = max_by(value_struct, struct("_version", ~col("_deleted"))).alias(
        "_newest"
    )
    latest_df = changes_df.groupBy(*key).agg(latest_values).select(*key, "_newest.*")
    return (latest_df if keep_removals else latest_df.filter("NOT _deleted")).select(
        *changes_df.columns
    )
