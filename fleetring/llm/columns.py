"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace. Far cheaper than matching ``WORD_PATTERN``."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def document_key() -> Column:
    """Return a non-null join key that identifies a document even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than at each reference inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def hash_elements(elements: Column) -> Column:
    return transform(elements, lambda x: xxhash64(x))


def window_hash(hashes: Column, start: Column, width: int) -> Column:
    """Hash ``width`` consecutive elements from ``start``. ``hashes`` should be cheap to evaluate."""
    return xxhash64(
        hashes[start], *(hashes[start + offset] for offset in range(1, width))
    )


def window_hashes(hashes: Column, width: int) -> Column:
    return transform(
        index_range(size(hashes) - (width - 1)),
        lambda start: window_hash(hashes, start, width),
    )


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def constant_array(values: Sequence[float], element_type: str) -> Column:
    """Build a large array literal, sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
