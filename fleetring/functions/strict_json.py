"""Strict JSON (RFC 8259) parsing on top of Spark's JSON parsers.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the input is wrapped
in an *envelope*: an array that also holds a sentinel, a random number that no payload can predict. The
sentinel is parsed at its expected index only if the input is exactly one JSON value.

The parsers also reject very deep nesting, very long keys and very long numbers, and can't represent unpaired
surrogates. These are replaced with sentinel-tagged placeholders before parsing and restored on serialization.
"""

import secrets
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    format_string,
    from_json,
    get,
    greatest,
    isnull,
    left,
    length,
    lit,
    ltrim,
    overlay,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    rpad,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

SENTINEL = 2**62 + secrets.randbits(62)

# Token patterns for valid JSON. Possessive quantifiers prevent regex stack overflows on long strings.
STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NUMBER_PATTERN = r"[-\d][-+.\deE]*+"
NON_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][-+]?\d++)?|[eE][-+]?\d++)"

# The variant type stores numbers of up to 38 digits exactly, unless they have an exponent.
MAX_EXACT_DIGITS = 38
INEXACT_NUMBER_PATTERN = rf"\d(?:[eE]|[\d.]{{{MAX_EXACT_DIGITS}}})"

# Parser limits are roughly 1,000 nesting levels, 1,000 digits per number and 50,000 characters per key.
SHORT_TEXT_CHARS = 990
LEVELS_PER_LAYER = 400
LONG_NUMBER_PATTERN = r"(?=[-+.\deE]{400})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?![-+.\deE]|\s*+:)"
LONG_KEY_CHARS = 40_000
VALID_KEY_PATTERN = (
    r'^"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"[ \t\n\r]*+:\z'
)
SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
SURROGATE_PATTERN = r"u[dD][89a-fA-F]\p{XDigit}{2}"

ROOT_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once. A plain ``withColumn`` is re-evaluated by every filter that uses it."""
    return df.withColumn(name, explode(array(value)))


def with_typed_json(
    df: DataFrame, text: Column, field_types: Mapping[str, str]
) -> DataFrame:
    """Add a ``typed`` struct of the given fields; null unless the text is a strict JSON object matching their types."""
    fields_ddl = "".join(
        f",`{key}`:{data_type}" for key, data_type in field_types.items()
    )
    schema = f"list array<struct<seal:bigint{fields_ddl}>>, unparsed string"
    # The leading sentinel detects input that closes the array and opens another under the same key.
    wrapped = concat(
        lit(f'{{"list":[{{"seal":{SENTINEL}}},'),
        text,
        lit(f',{{"seal":{SENTINEL}}}]}}'),
    )
    leading, content, trailing = (get("typed.list", i) for i in range(3))
    is_valid = (
        isnull("typed.unparsed")
        & (leading["seal"] == SENTINEL)
        & (trailing["seal"] == SENTINEL)
    )
    parsed_df = with_column_evaluated_once(
        df, "typed", from_json(wrapped, schema, STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn("typed", when(is_valid, content))


def with_variant_envelope(df: DataFrame, text: Column) -> DataFrame:
    """Add an ``envelope`` variant column for ``get_json_field``; null unless the text is strict JSON.

    Also configures the session's variant parser to allow duplicate keys, keeping the last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_valid = try_variant_get("envelope", "$[1]", "bigint") == SENTINEL
    parsed_df = with_column_evaluated_once(
        df.withColumn("envelope", text), "envelope", _build_envelope_expr()
    )
    return parsed_df.withColumn("envelope", when(is_valid, col("envelope")))


@cache
def _build_envelope_expr() -> Column:
    """Build the ``[outermost layer, sentinel, *deeper layers]`` variant. Cached because it takes many JVM calls."""
    text = col("envelope")
    skip_pattern = (
        rf'(?:[^-"\d]++|{STRING_PATTERN}|(?!{LONG_NUMBER_PATTERN}){NUMBER_PATTERN})*+'
    )
    masked = regexp_replace(
        _replace_long_keys(text),
        rf"\G({skip_pattern})({LONG_NUMBER_PATTERN})",
        f'$1"{SENTINEL}$2"',
    )
    joined_layers = array_join(
        array_insert(reverse(_split_into_layers(masked)), 2, str(SENTINEL)), ","
    )
    content = when(
        length(text) < SHORT_TEXT_CHARS, concat(text, lit(f",{SENTINEL}"))
    ).otherwise(joined_layers)
    return try_parse_json(concat(lit("["), content, lit("]")))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return transform(array(value), lambda x: func(x))[0]


def _split_into_layers(text: Column) -> Column:
    """Split JSON text into layers of bounded depth, outermost last. Null if an extracted layer is never closed.

    Each extracted layer is replaced in its parent by the placeholder string ``<sentinel>@<layer index>``.
    """

    def build_layers(segments: Column) -> Column:
        # Each segment starts at a bracket, so its depth follows from its index and its rank among brackets of its kind.
        def find_boundaries(
            bracket_pattern: str, depth: Callable[[Column, Column], Column]
        ) -> Column:
            indices = F.filter(
                sequence(lit(0), size(segments) - 1),
                lambda i: segments[i].rlike(bracket_pattern),
            )
            return F.filter(
                indices,
                lambda i, rank: (depth(i, rank) > 0)
                & (depth(i, rank) % LEVELS_PER_LAYER == 0),
            )

        def consume_chunk(state: Column, end: Column) -> Column:
            chunk = array_join(
                F.slice(segments, state["at"] + 1, end - state["at"]), ""
            )
            stack, completed = state["opened"], state["done"]
            placeholder = format_string(f'"{SENTINEL}@%d"', size(completed))
            parent = array(concat(get(stack, 1), placeholder, substr(chunk, lit(2))))
            next_completed = concat(
                completed, array(concat(stack[0], left(chunk, lit(1))))
            )
            return when(
                chunk.rlike(r"^[\]}]"),
                make_state(
                    end, concat(parent, F.slice(stack, 3, size(stack))), next_completed
                ),
            ).otherwise(make_state(end, concat(array(chunk), stack), completed))

        def make_state(offset: Column, stack: Column, completed: Column) -> Column:
            return struct(
                offset.alias("at"), stack.alias("opened"), completed.alias("done")
            )

        boundaries = concat(
            find_boundaries(r"^[\[{]", lambda i, rank: 2 * rank + 2 - i),
            find_boundaries(r"^[\]}]", lambda i, rank: i - 1 - 2 * rank),
            array(size(segments)),
        )
        empty_array = array().cast("array<string>")
        return aggregate(
            sort_array(boundaries),
            make_state(lit(0), empty_array, empty_array),
            consume_chunk,
            lambda state: when(
                size(state["opened"]) == 1, concat(state["done"], state["opened"])
            ),
        )

    segments = regexp_extract_all(
        concat(lit(" "), text), lit(rf"(?s).(?:{STRING_PATTERN}|[^\[\]{{}}])*+"), 0
    )
    is_shallow = regexp_count(text, lit(r"[\[{]")) < LEVELS_PER_LAYER
    return when(is_shallow, array(text)).otherwise(
        _evaluate_once(segments, build_layers)
    )


def _tokenize_keys(text: Column) -> Column:
    return regexp_extract_all(text, lit(rf'(?s){STRING_PATTERN}(?:\s*+:)?|.[^"]*+'), 0)


def _is_long_key(token: Column) -> Column:
    return (length(token) > LONG_KEY_CHARS) & token.rlike(VALID_KEY_PATTERN)


def _strip_key_whitespace(token: Column) -> Column:
    return regexp_replace(token, r'"\s*+:\z', '":')


def _key_placeholder(token: Column) -> Column:
    return format_string(f'"{SENTINEL}#%s":', sha2(_strip_key_whitespace(token), 256))


def _replace_long_keys(text: Column) -> Column:
    def mask_long_key(token: Column) -> Column:
        return when(_is_long_key(token), _key_placeholder(token)).otherwise(token)

    masked_tokens = transform(_tokenize_keys(text), mask_long_key)
    return when(length(text) > LONG_KEY_CHARS, array_join(masked_tokens, "")).otherwise(
        text
    )


def get_json_field(envelope: Column, path: str, data_type: str) -> Column:
    """Extract the value at ``path`` (``""`` for the root), or null if it can't be cast to ``data_type``."""
    return try_variant_get(envelope, f"$[0]{path}", data_type)


def quote_non_integers(text: Column) -> Column:
    """Quote numeric field values that have a fraction or an exponent, without affecting JSON validity.

    The variant parser would otherwise round some of them and make others look like integers.
    ``unquote_numbers`` reverses this.
    """
    skip_pattern = rf'(?:[^":]++|{STRING_PATTERN}|:(?!\s*+{NON_INTEGER_PATTERN}))*+'
    return regexp_replace(
        text, rf"\G({skip_pattern}:\s*+)({NON_INTEGER_PATTERN})", f'$1"{SENTINEL}$2"'
    )


def unquote_numbers(field_text: Column) -> Column:
    """Restore the numbers that were quoted before parsing, in a field that was extracted as a string."""
    return regexp_replace(field_text, f'"?{SENTINEL}([-+.0-9eE]++)"?', "$1")


def root_type(valid_text: Column) -> Column:
    first_char = regexp_extract(valid_text, r"\S", 0)
    type_cases = [
        when(first_char == char, type_name)
        for char, type_name in ROOT_TYPE_BY_FIRST_CHAR.items()
    ]
    return coalesce(*type_cases, lit("number"))


def skeleton(valid_text: Column) -> Column:
    """Reduce JSON text to its keys and types by emptying string values and zeroing numbers."""
    blanked = regexp_replace(
        valid_text,
        rf'\G((?:[^"]++|{STRING_PATTERN}(?=\s*:))*+){STRING_PATTERN}',
        '$1""',
    )
    return regexp_replace(
        blanked,
        rf'\G(?<kept>(?:[^-"\d]++|{STRING_PATTERN})*+){NUMBER_PATTERN}',
        "${kept}0",
    )


@cache
def normalized(text_column: str) -> Column:
    """Return canonical JSON: compact, with sorted keys and normalized numbers.

    Null for rows whose ``envelope`` is null.
    """
    text = col(text_column)
    envelope = col("envelope")
    serialized = to_json(get_json_field(envelope, "", "variant"))
    needs_lossless = text.rlike(rf"{INEXACT_NUMBER_PATTERN}|\\{SURROGATE_PATTERN}")
    fast_path = _evaluate_once(
        when(~needs_lossless, serialized), lambda x: when(~x.contains(str(SENTINEL)), x)
    )
    return when(envelope.isNotNull(), coalesce(fast_path, _normalize_lossless(text)))


def _normalize_lossless(valid_text: Column) -> Column:
    """Normalize layer by layer, using placeholders for anything the parser would reject or alter."""

    def merge_layers(layers: Column) -> Column:
        indices_desc = sequence(size(layers) - 1, lit(0))
        return aggregate(
            indices_desc,
            element_at(layers, -1),
            lambda acc, i: replace(
                acc, format_string(f'"{SENTINEL}@%d"', i), layers[i]
            ),
        )

    skip_pattern = rf"(?:[^\\]++|{SURROGATE_PAIR_PATTERN}|\\(?!{SURROGATE_PATTERN}).)*+"
    masked = regexp_replace(
        _replace_long_keys(valid_text),
        rf"\G({skip_pattern})\\({SURROGATE_PATTERN})",
        f"$1~{SENTINEL}~$2",
    )
    serialized = _evaluate_once(
        transform(_split_into_layers(masked), lambda layer: _reserialize_json(layer)),
        merge_layers,
    )
    return aggregate(
        F.filter(_tokenize_keys(valid_text), lambda token: _is_long_key(token)),
        replace(serialized, lit(f"~{SENTINEL}~"), lit("\\")),
        lambda acc, key: replace(
            acc, _key_placeholder(key), _strip_key_whitespace(key)
        ),
    )


def _reserialize_json(valid_text: Column) -> Column:
    """Parse and reserialize JSON, masking numbers so that the parser can't round them.

    Each number is replaced with its token index, then restored in canonical form after serialization.
    """

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(
            text, lit(rf'{STRING_PATTERN}|{NUMBER_PATTERN}|[^-"\d]++'), 0
        )

    def replace_number(token: Column, replacement: Column) -> Column:
        return when(token.rlike(r"^[-\d]"), replacement).otherwise(token)

    def round_trip(tokens: Column) -> Column:
        masked = transform(
            tokens, lambda token, i: replace_number(token, i.cast("string"))
        )
        serialized = tokenize(to_json(try_parse_json(array_join(masked, ""))))
        restored = transform(
            serialized,
            lambda token: replace_number(token, get(tokens, token.try_cast("int"))),
        )
        return array_join(
            transform(
                restored,
                lambda token: replace_number(token, _canonicalize_number(token)),
            ),
            "",
        )

    return _evaluate_once(tokenize(valid_text), round_trip)


def _canonicalize_number(number: Column) -> Column:
    """Format a number as the variant type would, or as significand and exponent if it has too many digits."""
    integer_part, fraction, exponent = (
        regexp_extract(number, r"(\d+)\.?(\d*)[eE]?(.*)", group) for group in (1, 2, 3)
    )
    unscaled = ltrim(concat(integer_part, fraction), lit("0"))
    significand = rtrim(unscaled, lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    n_integer_digits = length(unscaled) - length(fraction) + shift
    power = n_integer_digits - length(significand)
    sign = when(number.startswith("-"), "-").otherwise("")
    zero = lit("0")
    point_pos = n_integer_digits.try_cast("int")
    exceeds_precision = (
        greatest(n_integer_digits, -power, length(significand)) > MAX_EXACT_DIGITS
    )
    return (
        when(significand == "", zero)
        .when(shift.isNull(), number)
        .when(
            exceeds_precision, concat(sign, significand, lit("e"), power.cast("string"))
        )
        .when(power >= 0, concat(sign, rpad(significand, point_pos, zero)))
        .when(
            point_pos <= 0,
            concat(sign, lit("0."), repeat(zero, -point_pos), significand),
        )
        .otherwise(concat(sign, overlay(significand, lit("."), point_pos + 1, 0)))
    )
