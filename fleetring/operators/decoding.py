"""Parse JSON payloads into the typed columns used downstream."""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from fleetring.functions import payloads, strict_json

FLAG_FIELDS = ("status", "masks")


def parse_payloads(df: DataFrame, *field_names: str) -> DataFrame:
    """Add ``is_json``, true if ``datastring`` is strict JSON, and the requested ``payloads.PAYLOAD_FIELDS``.

    Nearly all payloads match the expected schema and take the typed parser, which skips unrequested
    fields. The rest fall back to the variant parser, which takes over twice as long.
    """
    fields = {name: payloads.PAYLOAD_FIELDS[name] for name in field_names}
    payload = col("datastring")
    typed_input = (
        when(~payloads.has_irregular_value(payload), payload)
        if "sensors" in fields
        else payload
    )
    variant_input = strict_json.quote_non_integers(payload) if fields else payload

    typed_payload = col("typed")
    is_regular = col("_regular")
    field_checks = (
        field.is_regular(typed_payload[field.key]) for field in fields.values()
    )
    parsed_df = strict_json.with_typed_json(
        df, typed_input, {f.key: f.data_type for f in fields.values()}
    )
    parsed_df = strict_json.with_column_evaluated_once(
        parsed_df, "_regular", reduce(and_, field_checks, typed_payload.isNotNull())
    )
    return strict_json.with_variant_envelope(
        parsed_df, when(~is_regular, variant_input)
    ).select(
        *df.columns,
        (is_regular | isnotnull("envelope")).alias("is_json"),
        *map(_parsed_field, fields)
    )


def decode_payloads(df: DataFrame, *field_names: str) -> DataFrame:
    """Keep rows with strict JSON and add the requested fields. ``datastring`` is dropped unless requested."""
    parsed_df = parse_payloads(
        df, *(name for name in field_names if name != "datastring")
    )
    return parsed_df.filter("is_json").drop(
        "is_json", *{"datastring"}.difference(field_names)
    )


@cache
def _parsed_field(name: str) -> Column:
    """Return a field from the typed parser or the variant fallback. Cached, as building it takes many JVM calls."""
    field = payloads.PAYLOAD_FIELDS[name]
    fallback_value = field.read_leniently(col("envelope"))
    return (
        when(col("_regular"), col("typed")[field.key])
        .otherwise(fallback_value)
        .alias(name)
    )
