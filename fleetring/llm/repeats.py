"""Substring deduplication: use suffix arrays to remove passages found in an earlier document.

Candidate fragments are grouped so that identical windows are co-located, and each block of groups
is indexed independently. A group too large for one block, such as a licence quoted by millions of
documents, is split by document. The windows remaining in each part are then compared across parts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetring.llm import batches
from fleetring.llm.bwt import min_rank_by_substring
from fleetring.llm.columns import evaluate_once, total, text_or_empty
from fleetring.llm.fragments import hash_substrings, find_candidate_fragments
from fleetring.llm.frames import (
    broadcast_if_small,
    group_without_coalescing,
    restore_columns,
    stash_columns,
    get_shuffle_partitions,
    stored,
    materialize_result,
)

SPAN_SCHEMA = "rank long, text_hash long, start int, end int"
NULL_ID_RANK = (1 << 63) - 1


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeated substring search.

    ``min_bytes`` is the minimum repeat length. The other sizes bound per-task memory and never
    affect the result.
    """

    min_bytes: int = 50
    chunk_bytes: int = 2 << 20
    group_bytes: int = 1 << 20

    def __post_init__(self):
        if min(self.min_bytes, self.chunk_bytes, self.group_bytes) < 1:
            raise ValueError("sizes must be positive")

    @property
    def window_record(self) -> np.dtype:
        return np.dtype(
            [
                ("data", "u1", (self.min_bytes,)),
                ("rank", "<i8"),
                ("text_hash", "<i8"),
                ("start", "<i4"),
            ]
        )


def _document_columns() -> dict[str, Column]:
    return {
        "rank": coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK)),
        "text_hash": xxhash64(text_or_empty()),
        "data": text_or_empty().cast("binary"),
    }


def _min_rank_by_value(values: pa.Array, ranks: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum rank among elements with the same value."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ranks = np.full(len(encoded.dictionary), NULL_ID_RANK)
    np.minimum.at(min_ranks, codes, ranks)
    return min_ranks[codes]


def _build_span_table(
    source, rows: np.ndarray, offsets: np.ndarray | int, lengths: np.ndarray | int
) -> pa.Table:
    rank, text_hash, start = (
        np.asarray(source[name])[rows] for name in ("rank", "text_hash", "start")
    )
    start = (start + offsets).astype(np.int32)
    return pa.table(
        {
            "rank": rank,
            "text_hash": text_hash,
            "start": start,
            "end": (start + lengths).astype(np.int32),
        }
    )


def _search_block(
    block: pa.RecordBatch, config: RepeatSearchConfig, n_buckets: int
) -> pa.Table:
    """Return the spans to remove (``SPAN_SCHEMA``) and the remaining windows of split groups, bucketed by hash."""
    width = config.min_bytes
    ranks = block["rank"].to_numpy()
    # Exact duplicates of an earlier document's fragment are removed entirely and don't need indexing.
    is_duplicate = _min_rank_by_value(block["data"], ranks) < ranks
    duplicate_spans = _build_span_table(
        block,
        is_duplicate,
        0,
        np.diff(batches.get_bytes_and_offsets(block["data"])[1])[is_duplicate],
    )
    block = block.filter(~is_duplicate)

    data, offsets = batches.get_bytes_and_offsets(block["data"])
    sizes = np.diff(offsets)
    is_window = np.ones(len(data), bool)
    is_window[
        batches.concat_ranges(offsets[1:] - width + 1, np.full(len(block), width - 1))
    ] = False
    dense_ranks = np.unique(block["rank"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    window_ranks = np.where(is_window, np.repeat(dense_ranks, sizes), len(block))
    is_repeated = is_window & (
        min_rank_by_substring(data, window_ranks, width) < window_ranks
    )

    row_indices = batches.offsets_to_parent_indices(offsets)
    run_starts = batches.find_run_starts(is_repeated, row_indices)
    n_windows = np.diff(run_starts, append=len(data))[is_repeated[run_starts]]
    run_starts = run_starts[is_repeated[run_starts]]
    spans = _build_span_table(
        block,
        row_indices[run_starts],
        run_starts - offsets[row_indices[run_starts]],
        n_windows + width - 1,
    )

    remaining = np.flatnonzero(
        is_window & ~is_repeated & np.repeat(np.asarray(block["split"]), sizes)
    )
    windows = np.empty(len(remaining), config.window_record)
    windows["data"] = np.lib.stride_tricks.sliding_window_view(data, width)[remaining]
    for name in ("rank", "text_hash", "start"):
        windows[name] = block[name].to_numpy()[row_indices[remaining]]
    windows["start"] += remaining - offsets[row_indices[remaining]]
    hashes = (
        hash_substrings(data, width)[remaining]
        if len(remaining)
        else remaining.astype(np.uint64)
    )
    bucketed_windows = pa.table(
        batches.pack_buckets(windows, batches.splitmix64(hashes) % np.uint64(n_buckets))
    )
    return pa.concat_tables(
        [duplicate_spans, spans, bucketed_windows], promote_options="default"
    )


def _search_windows(bucket: pa.Table, config: RepeatSearchConfig) -> pa.Table:
    windows = batches.unpack_buckets(bucket, config.window_record)[0]
    values = batches.to_binary_array(
        windows["data"], np.arange(len(windows) + 1) * config.min_bytes
    )
    return _build_span_table(
        windows,
        _min_rank_by_value(values, windows["rank"]) < windows["rank"],
        0,
        config.min_bytes,
    )


def _find_overlapping_spans(
    fragments: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    part_counts = fragments.groupBy("home").agg(
        ceil(F.sum(length("data")) / config.group_bytes).alias("n_parts")
    )
    skewed_groups = stored(part_counts.filter(col("n_parts") > 1))
    n_buckets = 2 * (skewed_groups.agg(F.sum("n_parts")).first()[0] or 1)
    salt = pmod(xxhash64("chunk", "rank", "text_hash", "start"), "n_parts")
    groups = fragments.join(
        broadcast_if_small(skewed_groups, 32), "home", "left"
    ).select(
        xxhash64("home", salt).alias("group"),
        salt.isNotNull().alias("split"),
        "rank",
        "text_hash",
        "start",
        "data",
    )

    def search_blocks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batches.rebatch_by_group(
            record_batches, "group", "data", config.group_bytes // 8 + 1
        ):
            yield from _search_block(
                block, config, n_buckets
            ).combine_chunks().to_batches()

    groups = groups.repartition(
        get_shuffle_partitions(fragments.sparkSession), "group"
    ).sortWithinPartitions("group")
    block_results = stored(
        groups.mapInArrow(search_blocks, f"{SPAN_SCHEMA}, bucket long, records binary")
    )
    window_buckets = group_without_coalescing(
        block_results.filter(col("bucket").isNotNull()).select("bucket", "records"),
        "bucket",
    )
    cross_part_spans = window_buckets.applyInArrow(
        lambda bucket: _search_windows(bucket, config), SPAN_SCHEMA
    )
    return (
        block_results.filter(col("bucket").isNull())
        .drop("bucket", "records")
        .union(cross_part_spans)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    Starts and ends are sorted independently. There is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        return zip_with(
            F.filter(
                starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
            ),
            F.filter(
                ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
            ),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_starts = sort_array(spans["start"])
    sorted_ends = sort_array(spans["end"])
    return evaluate_once(
        sorted_starts,
        lambda starts: evaluate_once(
            sorted_ends, lambda ends: merge_sorted(starts, ends)
        ),
    )


def _with_spans(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    spark = docs.sparkSession
    rows = stash_columns(docs, **_document_columns())

    def find_spans() -> DataFrame:
        texts = rows.select(*_document_columns())
        fragments = materialize_result(
            spark,
            lambda: find_candidate_fragments(
                texts, config.min_bytes, config.chunk_bytes
            ),
        )
        spans_by_doc = _find_overlapping_spans(fragments, config).groupBy(
            "rank", "text_hash"
        )
        spans_by_doc = spans_by_doc.agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        return spans_by_doc.withColumn("spans", _merge_spans(col("spans")))

    # Don't broadcast: most documents have a span, so this table grows with the corpus.
    spans = materialize_result(spark, find_spans)
    empty_spans = array().cast("array<struct<start int, end int>>")
    return rows.join(spans, ["rank", "text_hash"], "left").withColumn(
        "spans", coalesce("spans", empty_spans)
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Segments are cast to strings, which Spark concatenates without decoding."""
    segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(data)),
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")


def find_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add the ``spans`` of UTF-8 bytes to remove, their total length ``n_removed``, and the ``kept_bytes``.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also occurs in a
    document with a smaller ``doc_id``. Substrings are matched against the full input texts and never
    cross document boundaries. Spans are maximal, sorted, half-open intervals ``[start, end)``.

    Null text is treated as empty, and null ids rank last. Rows with the same id are not deduplicated
    against each other, so duplicate rows get identical results. Empty input returns no rows.
    """
    spans = col("spans")
    result = _with_spans(docs, config).withColumns(
        {
            "n_removed": total(spans["end"]) - total(spans["start"]),
            "kept_bytes": _remove_spans(col("data"), spans),
        }
    )
    return restore_columns(docs, result, "spans", "n_removed", "kept_bytes")


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans identified by ``find_repeats`` from ``text``.

    A multi-byte character is removed entirely if any of its bytes is in a span.
    """
    data = col("data")

    def find_char_boundary(offset: Column, direction: int) -> Column:
        def is_boundary(position: Column) -> Column:
            return ~substring(data, position + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

        return coalesce(
            *(
                when(is_boundary(offset + direction * step), offset + direction * step)
                for step in range(4)
            ),
            offset,
        )

    def expand_span(span: Column) -> Column:
        return struct(
            find_char_boundary(span["start"], -1).alias("start"),
            find_char_boundary(span["end"], 1).alias("end"),
        )

    text = evaluate_once(
        transform("spans", expand_span), lambda spans: _remove_spans(data, spans)
    ).cast("string")
    return restore_columns(
        docs, _with_spans(docs, config).withColumn("text", text), "text"
    )
