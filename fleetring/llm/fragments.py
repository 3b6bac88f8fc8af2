"""Find candidate duplicate fragments across documents and group them for independent indexing.

Every window of ``min_bytes`` has an anchor, or minimizer: the minimum hash of its inner substrings.
Identical windows have the same anchor, so windows whose anchor occurs in only one document are
pruned. Each remaining anchor is assigned a group id, ``home``: the page of text where it first
occurs. Identical windows share a group, as do adjacent windows of a copied passage, which are
shuffled as one fragment. Hashes only determine where bytes are compared, so a collision costs time
but never changes the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from fleetring.llm import batches
from fleetring.llm.frames import group_without_coalescing, stored

FRAGMENT_SCHEMA = (
    "home long, chunk long, rank long, text_hash long, start int, data binary"
)
ANCHOR_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("page", "<u2")])
ANCHOR_ASSIGNMENT_DTYPE = np.dtype([("anchor", "<u4"), ("home", "<i8")])
PAGE_BYTES = 2 << 10
MAX_FRAGMENT_WINDOWS = 8 << 10
# Hash one tile at a time so that the working set fits in the CPU cache.
TILE_BYTES = 32 << 10
CHUNKS_PER_BUCKET = 4


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. Combined ranges may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every substring of ``width`` bytes, indexed by start position."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left << np.uint64(23) | left >> np.uint64(41)) ^ right) * np.uint64(
            0x9E3779B97F4A7C15
        )

    return _sliding_reduce(data.astype(np.uint64), width, combine)


def _find_anchor_runs(
    texts: pa.Array, min_bytes: int, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, text index, start and end of each run of windows that share an anchor.

    An anchor has the bucket id in its high bits and a hash in its low 32 bits. Positions are
    offsets into the concatenated texts.
    """
    data, offsets = batches.get_bytes_and_offsets(texts)
    substring_bytes = min_bytes * 5 // 9 + 1
    starts, anchors = [], []
    for tile_start in range(0, len(data) - min_bytes + 1, TILE_BYTES):
        hashes = hash_substrings(
            data[tile_start : tile_start + TILE_BYTES + min_bytes - 1], substring_bytes
        )
        min_hashes = _sliding_reduce(
            hashes, min_bytes - substring_bytes + 1, np.minimum
        )
        is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
        is_run_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [tile_start, tile_start + len(min_hashes)]
                    )
                )
            ]
            - tile_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(tile_start + run_starts)
        anchors.append(
            batches.splitmix64(min_hashes[run_starts]) % np.uint64(n_buckets << 32)
        )
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    text_idx = batches.offsets_to_parent_indices(np.searchsorted(starts, offsets))
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - min_bytes + 1
    )
    in_bounds = ends > starts
    return anchors[in_bounds], text_idx[in_bounds], starts[in_bounds], ends[in_bounds]


def _assign_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    def add_chunk_ids(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(
            batches.slice_batches(record_batches, "data", chunk_bytes)
        ):
            chunk_id = TaskContext.get().partitionId() << 20 | batch_idx
            yield batch.append_column(
                "chunk", pa.array(np.full(len(batch), chunk_id, np.int64))
            )

    return texts.mapInArrow(
        add_chunk_ids, "rank long, text_hash long, data binary, chunk long"
    )


def _emit_anchor_occurrences(
    chunks: DataFrame, min_bytes: int, n_buckets: int
) -> DataFrame:
    """Emit each distinct anchor once per chunk, or twice if it occurs in multiple texts of that chunk."""

    def emit_occurrences(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            chunk_bounds = [
                *batches.find_run_starts(batch["chunk"].to_numpy()).tolist(),
                len(batch),
            ]
            for chunk_start, chunk_end in zip(chunk_bounds, chunk_bounds[1:]):
                anchors, text_idx, starts, _ = _find_anchor_runs(
                    batch["data"][chunk_start:chunk_end], min_bytes, n_buckets
                )
                order, anchors = batches.sort_with_indices(anchors)
                first_idx = batches.find_run_starts(anchors)
                last_idx = np.append(first_idx[1:], len(order)) - 1
                emit_idx = np.repeat(
                    first_idx,
                    1 + (text_idx[order[first_idx]] != text_idx[order[last_idx]]),
                )
                records = np.empty(len(emit_idx), ANCHOR_OCCURRENCE_DTYPE)
                records["anchor"], records["page"] = (
                    anchors[emit_idx],
                    starts[order[emit_idx]] // PAGE_BYTES,
                )
                packed = batches.pack_buckets(
                    records, anchors[emit_idx] >> np.uint64(32)
                )
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(
                            batch["chunk"][chunk_start], len(packed["bucket"])
                        ),
                        **packed,
                    }
                )

    return chunks.select("chunk", "data").mapInArrow(
        emit_occurrences, "chunk long, bucket long, records binary"
    )


def _assign_anchor_groups(bucket: pa.Table) -> pa.Table:
    """Assign a group id to each anchor emitted more than once, and return the assignments packed by chunk."""
    occurrences, row_idx = batches.unpack_buckets(bucket, ANCHOR_OCCURRENCE_DTYPE)
    order, anchors = batches.sort_with_indices(occurrences["anchor"])
    counts = np.diff(batches.find_run_starts(anchors), append=len(order))
    shared_idx = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    chunk_ids = bucket["chunk"].to_numpy()[row_idx[shared_idx]]
    group_ids = np.minimum.reduceat(
        chunk_ids << 16 | occurrences["page"][shared_idx],
        batches.lengths_to_offsets(counts)[:-1],
    )
    records = np.empty(len(shared_idx), ANCHOR_ASSIGNMENT_DTYPE)
    records["anchor"], records["home"] = occurrences["anchor"][shared_idx], np.repeat(
        group_ids, counts
    )
    chunk_column, records = batches.pack_buckets(records, chunk_ids).values()
    return pa.table(
        {
            "chunk": chunk_column,
            "bucket": pa.repeat(bucket["bucket"][0], len(chunk_column)),
            "records": records,
        }
    )


def _extract_fragments(
    chunk: pa.Table, packed_assignments: pa.Table, min_bytes: int, n_buckets: int
) -> pa.Table:
    texts = chunk["data"].combine_chunks()
    anchors, text_idx, starts, ends = _find_anchor_runs(texts, min_bytes, n_buckets)
    assignments, row_idx = batches.unpack_buckets(
        packed_assignments, ANCHOR_ASSIGNMENT_DTYPE
    )
    shared_anchors = (
        packed_assignments["bucket"].to_numpy().astype(np.uint64)[row_idx]
        << np.uint64(32)
        | assignments["anchor"]
    )
    match_idx = (
        pc.index_in(anchors, value_set=pa.array(shared_anchors))
        .fill_null(-1)
        .to_numpy()
    )
    group_ids = np.append(assignments["home"], -1)[match_idx]

    first_idx = batches.find_run_starts(group_ids, text_idx)
    last_idx = np.append(first_idx[1:], len(group_ids)) - 1
    first_idx, last_idx = (
        first_idx[group_ids[first_idx] >= 0],
        last_idx[group_ids[first_idx] >= 0],
    )
    span_offsets = batches.lengths_to_offsets(
        -((starts[first_idx] - ends[last_idx]) // MAX_FRAGMENT_WINDOWS)
    )
    span_idx = batches.offsets_to_parent_indices(span_offsets)
    first_idx, last_idx = first_idx[span_idx], last_idx[span_idx]
    fragment_starts = (
        starts[first_idx]
        + (np.arange(len(span_idx)) - span_offsets[span_idx]) * MAX_FRAGMENT_WINDOWS
    )
    lengths = (
        np.minimum(ends[last_idx] - fragment_starts, MAX_FRAGMENT_WINDOWS)
        + min_bytes
        - 1
    )

    data, offsets = batches.get_bytes_and_offsets(texts)
    return pa.table(
        {
            "home": group_ids[first_idx],
            **{
                name: chunk[name].take(text_idx[first_idx])
                for name in ("chunk", "rank", "text_hash")
            },
            "start": (fragment_starts - offsets[text_idx[first_idx]]).astype(np.int32),
            "data": batches.to_binary_array(
                data[batches.concat_ranges(fragment_starts, lengths)],
                batches.lengths_to_offsets(lengths),
            ),
        }
    )


def find_candidate_fragments(
    texts: DataFrame, min_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Return candidate fragments (``FRAGMENT_SCHEMA``) for a table of ``rank``, ``text_hash`` and binary ``data``.

    Any window that occurs in two rows is contained in one fragment from each, and both fragments
    have the same ``home``.
    """
    # Materialize the chunks so that their assignment stays stable even if an executor is lost later.
    chunks = _assign_chunks(texts.filter(length("data") >= min_bytes), chunk_bytes)
    chunks = stored(chunks.withColumn("n_bytes", length("data")))
    n_chunks = (chunks.agg(F.sum("n_bytes")).first()[0] or 0) // chunk_bytes + 1
    n_buckets = n_chunks // CHUNKS_PER_BUCKET + 1
    occurrences = _emit_anchor_occurrences(chunks, min_bytes, n_buckets)
    anchor_groups = stored(
        group_without_coalescing(occurrences, "bucket").applyInArrow(
            _assign_anchor_groups, occurrences.schema
        )
    )
    return (
        group_without_coalescing(chunks, "chunk")
        .cogroup(group_without_coalescing(anchor_groups, "chunk"))
        .applyInArrow(
            lambda chunk, packed_assignments: _extract_fragments(
                chunk, packed_assignments, min_bytes, n_buckets
            ),
            FRAGMENT_SCHEMA,
        )
    )
