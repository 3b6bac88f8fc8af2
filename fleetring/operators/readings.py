"""The reading log: every valid reading at its actual arrival time, regardless of ring retention."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, max_by

from fleetring.operators import metrics, status
from fleetring.operators.decoding import FLAG_FIELDS, decode_payloads
from fleetring.scale.blocks import Blocks
from fleetring.scale.scans import group_aggregate, scan
from fleetring.scale.scratch import materialize
from fleetring.scale.shuffles import repartition_by_keys

DeviceOperator = Callable[[DataFrame, Blocks], DataFrame]


def get_latest_per_timestamp(df: DataFrame, ts_col: str) -> DataFrame:
    """Deduplicate by device name and timestamp, keeping the row with the highest ``seq``."""
    value_cols = [name for name in df.columns if name not in ("devname", ts_col)]
    return df.groupBy("devname", ts_col).agg(
        *(max_by(name, "seq").alias(name) for name in value_cols)
    )


@dataclass(frozen=True)
class ReadingLog:
    """A feed's readings and the measurements, points, flags and events derived from them.

    A *reading* is a feed row with a device name and a strictly valid JSON payload. Readings are
    deduplicated by name and timestamp, keeping the highest ``seq``.
    """

    rows: DataFrame
    blocks: Blocks
    pinned: bool = False
    parts: tuple[ReadingLog, ...] = ()

    @classmethod
    def of(cls, feed: DataFrame) -> ReadingLog:
        """Build a log from a feed, detecting skewed device names without reading any payloads."""
        rows = feed.filter(isnotnull("devname")).select(
            "devname", col("arrival_ts").alias("ts"), "seq", "datastring"
        )
        blocks = Blocks.measure(rows, ["devname"], ["ts"])
        return cls(rows, blocks)

    def pin(self, *fields: str) -> ReadingLog:
        """Return a log with only ``fields``, decoded and materialized in scratch tables for reuse."""
        return self._pinned_apart(lambda log: materialize(log.readings(*fields)))

    def flag_changes(self) -> ReadingLog:
        """Return a smaller log with the same events and mask changes, as most readings repeat their flags.

        A skewed name mixes many senders and rarely repeats its flags, so all its readings are kept.
        """

        def filter_changes(log: ReadingLog) -> DataFrame:
            readings = log._gathered(*FLAG_FIELDS)
            return (
                readings
                if log.blocks.crowded
                else materialize(status.flag_changes(readings, log.blocks))
            )

        return self._pinned_apart(filter_changes)

    def per_device(self, transform: Callable[[ReadingLog], DataFrame]) -> DataFrame:
        """Apply a transformation that processes each device independently.

        Non-skewed devices need a single shuffle. Only skewed devices incur the cost of being split
        into blocks.
        """
        return reduce(DataFrame.unionByName, map(transform, self._separate()))

    def over_points(self, operator: DeviceOperator) -> DataFrame:
        return self.per_device(lambda log: operator(log.points(), log.blocks))

    def points_by_device(self) -> DataFrame:
        """Return points with each non-skewed device in one partition, so per-series sums combine before a shuffle."""
        return self.per_device(ReadingLog.points)

    def over_flags(self, operator: DeviceOperator) -> DataFrame:
        return self.per_device(lambda log: operator(log.flags(), log.blocks))

    def over_events(self, operator: DeviceOperator) -> DataFrame:
        return self.per_device(lambda log: operator(log.events(), log.blocks))

    def readings(self, *fields: str) -> DataFrame:
        """Return ``devname``, ``ts``, ``seq`` and the requested ``decode_payloads`` fields."""
        if self.pinned:
            return self.rows.select("devname", "ts", "seq", *fields)

        def decode_and_deduplicate(log: ReadingLog) -> DataFrame:
            # A skewed name is too large for one task, so also partition by timestamp and pre-aggregate hot keys.
            keys = ["devname", "ts"] if log.blocks.crowded else ["devname"]
            blocks = log.blocks.recut(log.rows, keys)
            decoded_dfs = []
            for df, part_blocks in blocks.separate(log.rows, keys):
                decoded = decode_payloads(log.blocks.spread(df, "devname"), *fields)
                decoded_dfs.append(
                    get_latest_per_timestamp(decoded, "ts")
                    if part_blocks.crowded
                    else decoded
                )
            return get_latest_per_timestamp(
                repartition_by_keys(
                    reduce(DataFrame.unionByName, decoded_dfs), blocks.n_rows, *keys
                ),
                "ts",
            )

        return self.per_device(decode_and_deduplicate)

    def measurements(self) -> DataFrame:
        return metrics.measurements(self.readings("sensors"))

    def points(self) -> DataFrame:
        return metrics.extract_metric_points(self._gathered("sensors"))

    def flags(self) -> DataFrame:
        return status.decode_flags(self._gathered(*FLAG_FIELDS))

    def edges(self) -> DataFrame:
        return self.over_flags(status.status_edges)

    def events(self) -> DataFrame:
        return self.over_flags(status.flag_events)

    def bounded_events(self) -> DataFrame:
        """Return events with ``until_time``: the end time or, for open events, the device's last reading time."""

        def build_events_with_last_ts(log: ReadingLog) -> DataFrame:
            readings = log.readings(*FLAG_FIELDS)
            with_last_ts = scan(
                readings,
                ["devname"],
                ["ts"],
                log.blocks,
                last_ts=group_aggregate(F.max, "ts"),
            )
            return status.flag_events(
                status.decode_flags(with_last_ts, "last_ts"), log.blocks
            )

        until_time = coalesce("end_time", "last_ts").alias("until_time")
        events = self.per_device(build_events_with_last_ts)
        return events.select(
            *status.DEVICE_STATE_KEY, "start_time", "end_time", until_time, "status"
        )

    def _separate(self) -> tuple[ReadingLog, ...]:
        if self.parts:
            return self.parts
        return tuple(
            ReadingLog(*part, self.pinned)
            for part in self.blocks.separate(self.rows, ["devname"])
        )

    def _pinned_apart(
        self, build_readings: Callable[[ReadingLog], DataFrame]
    ) -> ReadingLog:
        """Pin skewed and non-skewed devices separately, so repeated passes over skewed devices scan only their rows."""
        parts = tuple(
            ReadingLog(build_readings(log), log.blocks, pinned=True)
            for log in self._separate()
        )
        rows = reduce(DataFrame.unionByName, (part.rows for part in parts))
        return ReadingLog(rows, self.blocks, pinned=True, parts=parts)

    def _gathered(self, *fields: str) -> DataFrame:
        """Return readings with each non-skewed device in one partition. Scratch tables lose this partitioning."""
        readings = self.readings(*fields)
        return self.blocks.gather(readings, "devname") if self.pinned else readings
