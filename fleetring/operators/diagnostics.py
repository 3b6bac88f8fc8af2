"""Device diagnostics from payloads: sensor inventory, schema profile, masks, unmapped bits and restarts."""

import json
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    map_values,
    max_by,
    pandas_udf,
    posexplode_outer,
    regr_slope,
    sequence,
    sort_array,
    struct,
    try_subtract,
    when,
)

from fleetring.functions.strict_json import STRING_PATTERN, skeleton
from fleetring.functions.times import to_micros, seconds_between
from fleetring.operators.metrics import explode_sensors, measurements, cast_metrics
from fleetring.operators.status import DEVICE_STATE_KEY, with_status_masks
from fleetring.scale.blocks import Blocks
from fleetring.scale.scans import (
    next_value,
    last_seen,
    group_aggregate,
    previous,
    running_aggregate,
    scan,
)


def build_sensor_inventory(readings: DataFrame) -> DataFrame:
    """Summarize each device's sensors: first and last seen, total and valueless readings, and metrics."""
    named_sensors = explode_sensors(readings).where(isnotnull("sensorname"))
    reading_metrics = (
        cast_metrics(named_sensors.withColumn("item", explode_outer("data")))
        .groupBy("devname", "ts", "sensorname")
        .agg(
            (count("value") == 0).alias("silent"),
            collect_set("metric").alias("metrics"),
        )
        .select("*", posexplode_outer("metrics").alias("index", "metric"))
    )
    is_first_row = coalesce("index", lit(0)) == 0
    return reading_metrics.groupBy("devname", "sensorname").agg(
        count_if(is_first_row).alias("n_readings"),
        count_if(is_first_row & col("silent")).alias("n_silent"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        sort_array(collect_set("metric")).alias("metrics"),
    )


def profile_payload_schema(readings: DataFrame) -> DataFrame:
    """Return every JSON path and type in the payloads, with occurrence counts and first-seen time.

    A device's payloads vary in their values but rarely in their structure. They are therefore reduced
    to JSON skeletons and counted first, so only each device's few distinct skeletons are traversed.
    """

    @pandas_udf("array<struct<path:string,json_type:string,n:bigint>>")
    def count_paths_udf(skeletons: pd.Series) -> pd.Series:
        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            int: "number",
            bool: "boolean",
        }

        def count_paths(text: str) -> list[dict]:
            counts = Counter()
            stack = [("$", _parse_json_skeleton(text))]
            while stack:
                path, value = stack.pop()
                counts[
                    path.encode(errors="replace").decode(),
                    type_names.get(type(value), "null"),
                ] += 1
                if isinstance(value, dict):
                    stack.extend((f"{path}.{key}", item) for key, item in value.items())
                elif isinstance(value, list):
                    stack.extend((f"{path}[]", item) for item in value)
            return [
                {"path": path, "json_type": json_type, "n": n}
                for (path, json_type), n in counts.items()
            ]

        return skeletons.map(
            {text: count_paths(text) for text in skeletons.unique()}.get
        )

    skeleton_counts = readings.groupBy(
        "devname", skeleton(col("datastring")).alias("skeleton")
    ).agg(count("*").alias("n_readings"), F.min("ts").alias("first_ts"))
    paths = skeleton_counts.select(
        "devname", "n_readings", "first_ts", inline(count_paths_udf("skeleton"))
    )
    return paths.groupBy("path", "json_type").agg(
        F.sum(col("n") * col("n_readings")).alias("n_values"),
        F.sum("n_readings").alias("n_readings"),
        count_distinct("devname").alias("n_devices"),
        F.min("first_ts").alias("first_ts"),
    )


def _parse_json_skeleton(text: str) -> object:
    """Parse a skeleton like ``json.loads``, but iteratively, since payloads may nest to any depth."""
    stack = [[]]
    for key, token in re.findall(
        rf"(?:({STRING_PATTERN})\s*:\s*)?({STRING_PATTERN}|[\[\]{{}}]|\w+)", text
    ):
        if token in "]}":
            stack.pop()
            continue
        value = json.loads({"[": "[]", "{": "{}"}.get(token, token))
        if key:
            stack[-1][json.loads(key)] = value
        else:
            stack[-1].append(value)
        if token in "[{":
            stack.append(value)
    return stack[0][0]


def mask_history(flags: DataFrame, blocks: Blocks) -> DataFrame:
    """Return each mask's validity periods per device and state. The latest has a null ``valid_to``."""
    scan_args = (DEVICE_STATE_KEY, ["ts"], blocks)
    numbered = scan(
        flags.where(isnotnull("mask")).select(*DEVICE_STATE_KEY, "ts", "mask"),
        *scan_args,
        was=previous("mask"),
        n=running_aggregate(F.sum, 1),
        n_all=group_aggregate(F.sum, 1),
    )
    changes = numbered.where("mask IS DISTINCT FROM was")
    return scan(
        changes, *scan_args, valid_to=next_value("ts"), next_n=next_value("n")
    ).select(
        *DEVICE_STATE_KEY,
        "mask",
        col("ts").alias("valid_from"),
        "valid_to",
        expr("coalesce(next_n, n_all + 1) - n").alias("n_readings"),
    )


def find_unmapped_status_bits(readings: DataFrame) -> DataFrame:
    """Return, per device, the status bits that were set but not covered by any of the reading's masks."""
    zero = lit(0).cast("long")
    mapped_bits = aggregate(
        array_compact(map_values("masks")), zero, lambda acc, mask: acc.bitwiseOR(mask)
    )
    unmapped_counts = (
        with_status_masks(readings)
        .select(
            "devname",
            "ts",
            col("status").bitwiseAND(bitwise_not(mapped_bits)).alias("stray"),
        )
        .where("stray <> 0")
        .groupBy("devname", "stray")
        .agg(
            count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
        )
    )
    bit_positions = F.filter(
        sequence(lit(0), lit(63)), lambda bit: getbit("stray", bit) == 1
    )
    return (
        unmapped_counts.withColumn("bit_no", explode(bit_positions))
        .groupBy("devname", "bit_no")
        .agg(
            F.sum("n").alias("n_readings"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )


def extract_uptimes(
    readings: DataFrame, blocks: Blocks, restart_drop_ms: int = 60_000
) -> DataFrame:
    """Return each reading's ``uptime``, flagging drops of more than ``restart_drop_ms`` as ``restarted``."""
    uptimes = (
        measurements(readings)
        .groupBy("devname", "ts")
        .agg(F.min("timemillis").alias("uptime"))
    )
    with_previous = scan(
        uptimes.dropna(), ["devname"], ["ts"], blocks, was=previous("uptime")
    )
    is_restart = col("uptime") < try_subtract("was", lit(restart_drop_ms))
    return with_previous.withColumns(
        {"restarted": is_restart, "is_first": isnull("was")}
    ).drop("was")


def build_boot_sessions(
    readings: DataFrame, blocks: Blocks, min_span_s: int = 60
) -> DataFrame:
    """Sessionize readings by device restart and estimate each session's clock rate relative to ``ts``."""
    session_start = when(col("is_first") | col("restarted"), struct("ts", "uptime"))
    sessions = scan(
        extract_uptimes(readings, blocks),
        ["devname"],
        ["ts"],
        blocks,
        boot=last_seen(session_start),
    )
    clock_rate = regr_slope(
        col("uptime").cast("double") - col("boot.uptime"),
        (to_micros("ts") - to_micros("boot.ts")) / 1000,
    )
    meets_min_span = seconds_between(F.min("ts"), F.max("ts")) >= min_span_s
    return sessions.groupBy("devname", col("boot.ts").alias("first_ts")).agg(
        F.max("ts").alias("last_ts"),
        count("*").alias("n_readings"),
        max_by("uptime", "ts").alias("last_uptime_ms"),
        when(meets_min_span, clock_rate).alias("clock_rate"),
    )
