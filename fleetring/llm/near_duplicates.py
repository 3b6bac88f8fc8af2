"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

Identical shingle sets are deduplicated first. Sets that share an LSH band and have sufficiently
similar signatures form candidate groups. Pairs within a group are then verified by exact Jaccard
similarity to remove false positives, and the verified pairs are merged into connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    xxhash64,
)

from fleetring.llm import batches
from fleetring.llm.columns import document_key, text_or_empty
from fleetring.llm.frames import (
    broadcast_if_small,
    restore_columns,
    stash_columns,
    stored,
    materialize_result,
)
from fleetring.llm.linking import find_spanning_edges
from fleetring.llm.stars import connected_components
from fleetring.scale.joins import salted_join

DOCUMENT_KEY_SCHEMA = "key struct<doc_id long, text_hash long>"
# Pairs whose signature similarity is up to this many standard errors below the threshold are still verified exactly.
SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and similarity checks.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent`` percent.

    A pair with similarity J shares no band with probability ``(1 - J ** band_rows) ** bands``: with
    the defaults, 5 in a million at 0.8 and 6 in a billion at 0.85. ``block_bytes`` limits how much
    data a task compares at once.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    seed: int = 0
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.block_bytes) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError("sizes must be positive, and min_percent from 1 to 100")

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus per-text offsets."""
        words = batches.split_words(pc.ascii_lower(texts))
        hashes = batches.hash_strings(words.vocabulary)[words.codes]
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = batches.concat_ranges(words.offsets[:-1], n_shingles)
        text_ends = np.repeat(words.offsets[1:], n_shingles)
        shingles = np.zeros(len(starts), np.uint64)
        for i in range(self.shingle_words):
            shingles = batches.splitmix64(
                shingles
                + hashes.take(starts + i, mode="clip") * (starts + i < text_ends)
            )
        offsets = batches.lengths_to_offsets(n_shingles)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        distinct_indices = batches.find_run_starts(
            shingles, batches.offsets_to_parent_indices(offsets)
        )
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each set's signature: the low byte of its minimum under each hash ``(a * x + b) mod 2 ** 32``, ``a`` odd."""
        multipliers, addends = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.n_hashes), dtype=np.uint32
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        hashed = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.n_hashes), np.uint8)
        for i, (multiplier, addend) in enumerate(zip(multipliers | 1, addends)):
            np.add(np.multiply(values, multiplier, out=hashed), addend, out=hashed)
            min_hashes[non_empty, i] = np.minimum.reduceat(hashed, starts) & 0xFF
        return batches.to_binary_array(
            min_hashes, np.arange(len(offsets)) * self.n_hashes
        )

    def signatures_agree(self, payloads: pa.Array):
        signatures = batches.get_bytes_and_offsets(payloads)[0].reshape(
            -1, self.n_hashes
        )
        threshold = self.min_percent / 100
        min_matches = self.n_hashes * threshold - SIGNATURE_MARGIN * math.sqrt(
            self.n_hashes * threshold * (1 - threshold)
        )
        return (
            lambda i, candidates: (signatures[candidates] == signatures[i]).sum(
                axis=1, dtype=np.int32
            )
            >= min_matches
        )

    def sets_overlap(self, payloads: pa.Array):
        data, offsets = batches.get_bytes_and_offsets(payloads)
        encoded = pa.array(data.view(np.uint64)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        in_query = np.zeros(len(encoded.dictionary), np.int32)
        starts = offsets[:-1] // 8
        sizes = np.diff(offsets) // 8

        def meets_jaccard_threshold(i: int, candidates: np.ndarray) -> np.ndarray:
            query_codes = codes[starts[i] : starts[i] + sizes[i]]
            in_query[query_codes] = 1
            hits = in_query.take(
                codes.take(batches.concat_ranges(starts[candidates], sizes[candidates]))
            )
            in_query[query_codes] = 0
            n_shared = np.add.reduceat(
                hits, batches.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return 100 * n_shared >= self.min_percent * (
                sizes[i] + sizes[candidates] - n_shared
            )

        return meets_jaccard_threshold


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_batches(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(batch_iter, "text", 1 << 20):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            columns = [
                batch["key"],
                np.diff(offsets),
                digests,
                minhash.signatures(shingles, offsets),
            ]
            yield pa.record_batch(columns, ["key", "n_shingles", "digest", "signature"])

    return texts.mapInArrow(
        hash_batches,
        f"{DOCUMENT_KEY_SCHEMA}, n_shingles long, digest binary, signature binary",
    )


def _compute_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def shingle_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(batch_iter, "text"):
            payloads = batches.to_binary_array(*minhash.shingle_sets(batch["text"]))
            yield pa.record_batch({"node": batch["node"], "payload": payloads})

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, payload binary"
    )


def _find_candidate_groups(unique_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the candidate ``group`` of each ``node`` whose signature matches at least one other node's."""
    band = substring(
        "signature", col("band") * minhash.band_rows + 1, minhash.band_rows
    )
    banded_df = unique_sets.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    )
    members = banded_df.select(
        xxhash64("band", band).alias("group"),
        "node",
        lit(minhash.n_hashes).alias("weight"),
    )
    signatures = unique_sets.select("node", col("signature").alias("payload"))
    components = connected_components(
        find_spanning_edges(
            members, signatures, minhash.signatures_agree, minhash.block_bytes
        )
    )
    return _with_root_self_edges(components).withColumnRenamed("root", "group")


def _with_root_self_edges(components: DataFrame) -> DataFrame:
    return components.union(
        components.select("root").distinct().select(col("root").alias("node"), "root")
    )


def _find_representatives(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each document ``key`` with ``n_rows``, ``n_shingles`` and its component's representative key (``leader``)."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))

    def compute_representatives() -> DataFrame:
        # Materialize so the node ids stay stable even if an executor is lost later.
        signatures = stored(
            _compute_signatures(texts, minhash).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        sort_key = struct(col("key.doc_id").isNull(), "key")
        unique_sets = signatures.filter(col("n_shingles") > 0).groupBy(
            "digest", "n_shingles", "signature"
        )
        unique_sets = stored(
            unique_sets.agg(F.min("node").alias("node"), F.min(sort_key).alias("first"))
        )

        candidates = unique_sets.join(
            _find_candidate_groups(unique_sets, minhash), "node"
        ).withColumn("weight", 8 * col("n_shingles"))
        candidates = stored(
            candidates.select("group", "node", "weight", "first", "digest")
        )
        candidate_keys = broadcast_if_small(candidates.select("node", "first.key"), 64)
        payloads = stored(
            _compute_shingle_sets(
                texts.join(candidate_keys, "key"), minhash
            ).dropDuplicates(["node"])
        )
        members = candidates.select("group", "node", "weight")
        components = connected_components(
            find_spanning_edges(
                members, payloads, minhash.sets_overlap, minhash.block_bytes
            )
        )

        verified_df = stored(candidates.join(_with_root_self_edges(components), "node"))
        min_keys = stored(
            verified_df.groupBy("root").agg(F.min("first").alias("eldest"))
        )
        representatives = unique_sets.join(
            salted_join(verified_df, min_keys, ["root"], salt_by="node").select(
                "digest", "eldest"
            ),
            "digest",
            "left",
        )
        representatives = stored(
            representatives.select(
                "digest", coalesce("eldest.key", "first.key").alias("leader")
            )
        )
        unique_docs = signatures.groupBy("key", "n_shingles", "digest").agg(
            count("*").alias("n_rows")
        )
        unique_docs = salted_join(
            stored(unique_docs), representatives, ["digest"], "left", salt_by="key"
        )
        return unique_docs.select(
            "key", "n_rows", "n_shingles", coalesce("leader", "key").alias("leader")
        )

    return materialize_result(docs.sparkSession, compute_representatives)


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` columns that identify near-duplicate groups.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, and ``kept`` is true
    when that is the row's own id.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer
    words than the shingle size yields a single shingle of all its words. A text that is null or has
    no words has no shingles and matches nothing. Rows that share an id are each evaluated on their
    own text, and duplicate rows get identical results. Null ids sort last, so ``component_id`` is
    null only if every id in the component is null. Empty input returns no rows.
    """
    joined_df = stash_columns(docs, key=document_key()).join(
        _find_representatives(docs, minhash), "key"
    )
    component_id = col("leader.doc_id")
    joined_df = joined_df.withColumns(
        {
            "component_id": component_id,
            "kept": col("key.doc_id").eqNullSafe(component_id),
        }
    )
    return restore_columns(docs, joined_df, "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row, unchanged, from each component of ``group_near_duplicates``.

    The row with the minimum id is kept. Ties are broken by text hash, then arbitrarily among rows
    with the same id and text. Rows with no words match nothing, so they are all kept.
    """
    representatives = _find_representatives(docs, minhash).filter(col("n_shingles") > 0)
    is_representative = col("key") == col("leader")
    has_duplicates = col("n_rows") > 1
    keyed_df = stash_columns(docs, key=document_key())
    deduped_df = keyed_df.join(
        broadcast_if_small(
            representatives.filter(~is_representative | has_duplicates).select("key"),
            48,
        ),
        "key",
        "left_anti",
    )
    duplicate_keys = representatives.filter(is_representative & has_duplicates).select(
        "key"
    )
    if not duplicate_keys.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(duplicate_keys, 48), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return restore_columns(docs, deduped_df)
