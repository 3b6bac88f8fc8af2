"""Create a store and populate it from external tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, count, format_string, isnull, when

from fleetring.schemas import PRIMARY_KEYS, REQUIRED_COLUMNS, STORE_TABLE_SCHEMAS
from fleetring.sources.files import Folder
from fleetring.sources.store import STORED_SCHEMAS, RingStore, StoreState
from fleetring.sources.tables import column_types


class InvalidInputError(ValueError):
    """Raised when input rows violate a store table's schema or constraints."""


def open_store(
    spark: SparkSession, root: str, adopt: Mapping[str, str] | None = None
) -> RingStore:
    """Open the store at ``root``, creating any missing tables.

    New tables are empty unless ``adopt`` maps them to existing Parquet data. That data is registered
    in place without validation and is never modified. Existing tables are left unchanged.
    """
    store = RingStore(spark, root)
    txn = store.begin()
    missing_tables = [
        name for name in STORE_TABLE_SCHEMAS if name not in txn.base.tables
    ]
    for name in missing_tables:
        external_paths = (
            [Folder(spark, adopt[name]).uri()] if name in (adopt or {}) else []
        )
        txn.declare(name, STORED_SCHEMAS[name], external_paths)
    if missing_tables:
        txn.commit()
    return store


def import_tables(
    store: RingStore, tables: Mapping[str, DataFrame], import_id: str
) -> None:
    """Append rows unmodified to the store's tables, unless ``import_id`` was already imported.

    Raises ``InvalidInputError`` and commits nothing if any table's schema or constraints would be violated.
    """
    txn = store.begin()
    if not txn.claim(f"import:{import_id}"):
        return
    for name, df in tables.items():
        if dict(df.dtypes) != column_types(STORE_TABLE_SCHEMAS[name]):
            raise InvalidInputError(
                f"{name} must be ({STORE_TABLE_SCHEMAS[name]}), not {df.dtypes}"
            )
        txn.append(name, df)
    staged_state = StoreState(txn.preview())
    violations_df = reduce(
        DataFrame.union,
        (
            _find_constraint_violations(name, staged_state.read(name))
            for name in PRIMARY_KEYS
        ),
    )
    if violation := violations_df.first():
        raise InvalidInputError(violation.problem)
    txn.commit()


def _find_constraint_violations(table_name: str, df: DataFrame) -> DataFrame:
    primary_key = PRIMARY_KEYS[table_name]
    required_columns = REQUIRED_COLUMNS[table_name]
    error_message = coalesce(
        *(
            when(bool_or(isnull(column)), f"{table_name}.{column} is null")
            for column in required_columns
        ),
        when(
            count("*") > 1,
            format_string(f"{table_name}.{primary_key} %d is repeated", primary_key),
        ),
    )
    return (
        df.groupBy(primary_key)
        .agg(error_message.alias("problem"))
        .select("problem")
        .dropna()
    )
