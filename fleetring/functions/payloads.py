"""Schemas and parsers for device payload fields.

A regular payload looks like this::

    {"status": 18, "status masks": {"sensor_fault": 2, "low_battery": 16},
     "output": [{"sensor": "env", "data": [
         {"name": "temp", "timemillis": 81234, "value": 19.42, "unit": "C"}]}]}

Any field may be missing or have an unexpected type. Each ``PayloadField`` therefore declares a type,
used to parse regular payloads directly, and a lenient fallback parser for all others. Malformed
fields never raise; they become null or an empty array.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    flatten,
    forall,
    length,
    lit,
    map_keys,
    octet_length,
    size,
    struct,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from fleetring.functions.strict_json import unquote_numbers, get_json_field

VALUE_TYPE = "decimal(38,12)"
MEASUREMENT_SCHEMA = (
    f"struct<name:string,timemillis:bigint,value:{VALUE_TYPE},unit:string>"
)
MEASUREMENT_STRING_SCHEMA = (
    "struct<name:string,timemillis:string,value:string,unit:string>"
)

# Values that must bypass the typed parser: it strips commas from quoted numbers, takes minutes on
# very large exponents, and applies its own formatting to non-string labels.
IRREGULAR_VALUE_PATTERN = (
    r'"(?:value"\s*+:\s*+(?:"|[-\d.]++[eE])|(?:name|unit|sensor)"\s*+:\s*+[^"n])'
)
ESCAPED_LETTER_PREFIXES = (r"\u006", r"\u007")
# Matches zero with any exponent (rejected by the decimal cast) or any number with a very large negative exponent.
ZERO_OR_UNDERFLOW_PATTERN = (
    r"^\s*[-+]?(?:0+\.?0*[eE][-+]?\d+|(?:\d+\.?\d*|\.\d+)[eE]-0*[1-9]\d{4,})\s*$"
)


class PayloadField(NamedTuple):
    """A top-level payload field: its key, declared type, check on the typed result, and fallback parser."""

    key: str
    data_type: str
    is_regular: Callable[[Column], Column]
    read_leniently: Callable[[Column], Column]


def is_status_active(mask: Column, status: Column) -> Column:
    """Return 1 if ``mask & status`` is positive, 0 if not, and null if either input is null."""
    return (mask.bitwiseAND(status) > 0).cast("int")


def has_irregular_value(text: Column) -> Column:
    """Check for quoted or scientific-notation values, non-string labels, or Unicode escapes that could mask a key."""
    has_u006_escape, has_u007_escape = (
        text.contains(prefix) for prefix in ESCAPED_LETTER_PREFIXES
    )
    return text.rlike(IRREGULAR_VALUE_PATTERN) | (
        text.contains("\\") & (has_u006_escape | has_u007_escape)
    )


def to_long(text: Column) -> Column:
    return unquote_numbers(text).try_cast("long")


def parse_measurement_value(text: Column) -> Column:
    """Parse a measurement value, rounding half away from zero to 12 decimal places. Null if not numeric."""
    text = unquote_numbers(text)
    # The cast would otherwise accept non-ASCII digits.
    is_ascii = length(text) == octet_length(text)
    return (
        when(text.rlike(ZERO_OR_UNDERFLOW_PATTERN), "0")
        .when(is_ascii, text)
        .try_cast(VALUE_TYPE)
    )


def coerce_to_array(value: Column, element_type: str) -> Column:
    """Cast a variant to an array: empty if missing, single-element for any non-array (including JSON null)."""
    singleton = when(
        value.isNotNull(), array(try_variant_get(value, "$", element_type))
    )
    return coalesce(
        try_variant_get(value, "$", f"array<{element_type}>"), singleton, array()
    )


def _parse_status_word(envelope: Column) -> Column:
    return to_long(get_json_field(envelope, ".status", "string"))


def _parse_status_masks(envelope: Column) -> Column:
    raw_masks = get_json_field(envelope, "['status masks']", "map<string,string>")
    return transform_values(raw_masks, lambda _, mask: to_long(mask))


def _parse_sensors(envelope: Column) -> Column:
    def parse_measurement(item: Column) -> Column:
        return struct(
            unquote_numbers(item["name"]).alias("name"),
            to_long(item["timemillis"]).alias("timemillis"),
            parse_measurement_value(item["value"]).alias("value"),
            unquote_numbers(item["unit"]).alias("unit"),
        )

    def parse_sensor(entry: Column) -> Column:
        measurements = transform(
            coerce_to_array(entry["data"], MEASUREMENT_STRING_SCHEMA), parse_measurement
        )
        return struct(
            unquote_numbers(entry["sensor"]).alias("sensor"), measurements.alias("data")
        )

    roots = coerce_to_array(
        get_json_field(envelope, "", "variant"), "struct<output:variant>"
    )
    outputs = transform(
        roots,
        lambda root: coerce_to_array(
            root["output"], "struct<sensor:string,data:variant>"
        ),
    )
    return transform(flatten(outputs), parse_sensor)


def _has_unique_keys(masks: Column) -> Column:
    return masks.isNull() | (size(array_distinct(map_keys(masks))) == size(masks))


def _has_no_null_lists(sensors: Column) -> Column:
    """Check that no array is null, since the typed parser can't distinguish a missing array from JSON null."""
    return sensors.isNotNull() & forall(
        sensors, lambda entry: entry["data"].isNotNull()
    )


PAYLOAD_FIELDS = {
    "status": PayloadField("status", "bigint", lambda _: lit(True), _parse_status_word),
    "masks": PayloadField(
        "status masks", "map<string,bigint>", _has_unique_keys, _parse_status_masks
    ),
    "sensors": PayloadField(
        "output",
        f"array<struct<sensor:string,data:array<{MEASUREMENT_SCHEMA}>>>",
        _has_no_null_lists,
        _parse_sensors,
    ),
}
