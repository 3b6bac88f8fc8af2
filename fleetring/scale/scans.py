"""Skew-tolerant window functions for groups of any size.

``scan`` uses a regular Spark window when every group fits in one task. Otherwise the window runs per
block: each block is aggregated to one summary row, a window runs over the summaries, and the
contribution of the other blocks is added as a carry row at each end of every block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fleetring.functions.integers import Operand, as_column
from fleetring.functions.times import MICROS_PER_SECOND, add_seconds, to_micros
from fleetring.scale.blocks import Blocks
from fleetring.scale.shuffles import repartition_by_keys

AggregateFunction = Callable[[str], Column]
WindowFunction = Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class WindowScan:
    """A window function over ``value``, plus the functions that propagate its state across blocks."""

    value: Column
    result: WindowFunction
    summary: Callable[[str, Column], Column]
    from_earlier: WindowFunction | None = None
    from_later: WindowFunction | None = None


def previous(value: Operand) -> WindowScan:
    """Build a scan for the previous row's value (lag)."""
    return WindowScan(as_column(value), _lag, max_by, from_earlier=_lag)


def next_value(value: Operand) -> WindowScan:
    """Build a scan for the next row's value (lead)."""
    return WindowScan(
        as_column(value),
        lambda name, rows: lead(name).over(rows),
        min_by,
        from_later=_lag,
    )


def last_seen(value: Operand, strictly: bool = False) -> WindowScan:
    """Build a scan for the last non-null value (forward fill). ``strictly`` excludes the current row."""
    return WindowScan(
        as_column(value),
        _cumulative_window(_last_non_null, strictly),
        lambda name, sort_key: max_by(name, when(isnotnull(name), sort_key)),
        from_earlier=_cumulative_window(_last_non_null, strictly=True),
    )


def next_non_null(value: Operand) -> WindowScan:
    """Build a scan for the first non-null value strictly after the current row."""
    return WindowScan(
        as_column(value),
        lambda name, rows: F.expr(f"lead({name}) IGNORE NULLS").over(rows),
        lambda name, sort_key: min_by(name, when(isnotnull(name), sort_key)),
        from_later=_cumulative_window(_last_non_null, strictly=True),
    )


def running_aggregate(
    agg_func: AggregateFunction, value: Operand, strictly: bool = False
) -> WindowScan:
    """Build a scan for a cumulative ``F.sum``, ``F.min`` or ``F.max``. ``strictly`` excludes the current row."""
    return WindowScan(
        as_column(value),
        _cumulative_window(agg_func, strictly),
        lambda name, _: agg_func(name),
        from_earlier=_cumulative_window(agg_func, strictly=True),
    )


def group_aggregate(agg_func: AggregateFunction, value: Operand) -> WindowScan:
    """Build a scan for ``F.sum``, ``F.min`` or ``F.max`` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowScan(
        as_column(value),
        lambda name, rows: agg_func(name).over(rows.rowsBetween(*unbounded_frame)),
        lambda name, _: agg_func(name),
        from_earlier=_cumulative_window(agg_func, strictly=True),
        from_later=_cumulative_window(agg_func, strictly=True),
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Blocks,
    /,
    **columns: WindowScan,
) -> DataFrame:
    """Add the named window columns, partitioned by ``keys`` and sorted by ``order`` ascending with nulls last."""
    passthrough_cols = [name for name in rows.columns if name not in columns]
    input_specs = {f"_in_{name}": spec for name, spec in columns.items()}
    input_exprs = {name: spec.value for name, spec in input_specs.items()}
    sort_cols = [asc_nulls_last(name) for name in order]

    def build_result_columns(window: WindowSpec) -> list[Column]:
        return [
            spec.result(f"_in_{name}", window).alias(name)
            for name, spec in columns.items()
        ]

    if not blocks.crowded:
        window = Window.partitionBy(*keys).orderBy(*sort_cols)
        return rows.withColumns(input_exprs).select(
            *passthrough_cols, *build_result_columns(window)
        )

    shared_df = blocks.share(rows)
    # Rows may have fanned out since they were measured, e.g. a reading becomes one flag per state.
    n_rows = (
        blocks.n_rows if shared_df is rows else max(blocks.n_rows, shared_df.count())
    )
    rows = blocks.assign(shared_df, keys, order).withColumns(input_exprs)
    padded_df = rows.withColumn("_side", lit(0)).unionByName(
        _build_carry_rows(rows, keys, order, blocks, input_specs),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(*keys, *blocks.columns).orderBy("_side", *sort_cols)
    shuffled_df = repartition_by_keys(padded_df, n_rows, *keys, *blocks.columns)
    return (
        shuffled_df.select(*passthrough_cols, "_side", *build_result_columns(window))
        .filter("_side = 0")
        .drop("_side")
    )


def number_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Blocks,
    continues_run: Column,
) -> DataFrame:
    """Add a ``run`` ID that increments at every row where ``continues_run`` is false or null (gaps and islands)."""
    return scan(
        rows,
        keys,
        order,
        blocks,
        run=running_aggregate(F.sum, when(continues_run, 0).otherwise(1)),
    )


def add_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    blocks: Blocks,
    values: Mapping[str, Column],
    window_seconds: Mapping[str, int],
) -> DataFrame:
    """Add ``<value>_<window>`` columns with the rolling sum of each exact numeric value over each trailing window.

    Timestamps must be unique per key, and each value's type must be able to hold its sum over the
    whole key. A window ends at the current row and excludes a row exactly one window length earlier.
    """
    if not blocks.crowded:
        time_window = Window.partitionBy(*keys).orderBy("_at")
        rows = rows.withColumns({**values, "_at": to_micros(ts_col)})

        def trailing_sum(name: str, duration_s: int) -> Column:
            running_sum, expired_sum = (
                F.sum(name).over(
                    time_window.rangeBetween(
                        Window.unboundedPreceding, -delay * MICROS_PER_SECOND
                    )
                )
                for delay in (0, duration_s)
            )
            value_type = rows.schema[name].dataType
            return running_sum.cast(value_type) - coalesce(expired_sum, lit(0)).cast(
                value_type
            )

        return rows.withColumns(
            {
                f"{v}_{w}": trailing_sum(v, window_seconds[w])
                for v in values
                for w in window_seconds
            }
        )

    # Windows can span blocks, so explode each row into an entry event plus one expiry event per window.
    events_df = (
        blocks.share(rows)
        .withColumns(dict(values))
        .withColumn("_delay", explode(lit([0, *window_seconds.values()])))
        .withColumns(
            {"_at": add_seconds(ts_col, "_delay"), "_enters": col("_delay") == 0}
        )
    )
    running_sums = {
        f"{v}_{w}": running_aggregate(
            F.sum,
            F.expr(
                f"CASE _delay WHEN 0 THEN {v} WHEN {window_seconds[w]} THEN -{v} END"
            ),
        )
        for v in values
        for w in window_seconds
    }
    event_blocks = Blocks.measure(events_df, keys[: blocks.n_keys], ["_at"]).lazy()
    return scan(
        events_df, keys, ["_at", "_enters"], event_blocks, **running_sums
    ).filter("_enters")


def _build_carry_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Blocks,
    input_specs: dict[str, WindowScan],
) -> DataFrame:
    """Build two carry rows per block of a hot key: one for all preceding blocks, one for all following blocks."""
    tiebreakers = [expr for name in order[1:] for expr in (isnull(name), col(name))]
    sort_key = struct(order[0], *tiebreakers) if tiebreakers else col(order[0])
    summaries_df = (
        blocks.crowded_rows(rows, keys)
        .groupBy(*keys, *blocks.columns)
        .agg(
            *(
                spec.summary(name, sort_key).alias(name)
                for name, spec in input_specs.items()
            )
        )
    )

    def build_carry_struct(
        side: int, sort_direction: Callable[[str], Column]
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*map(sort_direction, blocks.columns))
        fields = []
        for name, spec in input_specs.items():
            carry_func = spec.from_earlier if side < 0 else spec.from_later
            fields.append(
                (carry_func(name, window) if carry_func else lit(None)).alias(name)
            )
        return struct(lit(side).alias("_side"), *fields)

    carry_structs = array(build_carry_struct(-1, asc), build_carry_struct(1, desc))
    return summaries_df.withColumn("_both", carry_structs).select(
        *keys, *blocks.columns, inline("_both")
    )


def _cumulative_window(agg_func: AggregateFunction, strictly: bool) -> WindowFunction:
    frame = (Window.unboundedPreceding, -1 if strictly else 0)
    return lambda name, rows: agg_func(name).over(rows.rowsBetween(*frame))


def _lag(name: str, rows: WindowSpec) -> Column:
    return lag(name).over(rows)


def _last_non_null(name: str) -> Column:
    return last(name, ignorenulls=True)
