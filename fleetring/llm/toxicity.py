"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from fleetring.llm import batches
from fleetring.llm.columns import text_or_empty
from fleetring.llm.frames import restore_columns, stash_columns, share, stored
from fleetring.scale.scratch import scratch_scope

BIAS_INDEX = 0
FTRL_STATE_SCHEMA = "feature int, z float, root_n float"


@dataclass(frozen=True)
class FeatureHasher:
    """Hash a text's words, and word pairs that skip up to ``max_skip`` words, to ``bits``-bit feature indices.

    Each word is hashed both in full and truncated to ``stem_chars``, so inflected forms share a
    feature. Words use the lower half of the feature space and pairs the upper half. Pairs far
    outnumber words and are mostly noise, so a word feature has value 1 and a pair ``pair_value``.
    """

    bits: int = 22
    max_skip: int = 2
    stem_chars: int = 4
    pair_value: float = 0.3

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct feature indices of each text, ignoring case and punctuation."""
        punctuation_to_space = np.arange(256, dtype=np.uint8)
        punctuation_to_space[list(string.punctuation.encode())] = ord(" ")
        for batch in batches.slice_batches([pa.record_batch({"text": texts})], "text"):
            data, offsets = batches.get_bytes_and_offsets(batch["text"])
            words = batches.split_words(
                batches.to_binary_array(punctuation_to_space[data], offsets).cast(
                    pa.string()
                )
            )
            normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, "¡«»¿–—‘’‚“”„…"))
            word_hashes = batches.hash_strings(normalized)[words.codes]
            stem_hashes = ~batches.hash_strings(
                pc.utf8_slice_codeunits(normalized, 0, self.stem_chars)
            )[words.codes]
            for start, end in zip(words.offsets, words.offsets[1:]):
                yield self._hashed(word_hashes[start:end], stem_hashes[start:end])

    def _hashed(self, word_hashes: np.ndarray, stem_hashes: np.ndarray) -> np.ndarray:
        pair_hashes = [
            word_hashes[:-gap] * np.uint64(2 * gap + 1) + word_hashes[gap:]
            for gap in range(1, self.max_skip + 2)
        ]
        indices = (
            np.concatenate([word_hashes, stem_hashes, *pair_hashes])
            >> np.uint64(65 - self.bits)
        ).astype(np.int32)
        indices[2 * len(word_hashes) :] += 1 << (self.bits - 1)
        indices = np.sort(np.append(indices, np.int32(BIAS_INDEX)))
        return indices[batches.find_run_starts(indices)]

    def values(self, indices: np.ndarray) -> np.ndarray:
        return np.where(
            indices < 1 << (self.bits - 1), np.float32(1), np.float32(self.pair_value)
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer with the per-coordinate learning rate ``alpha / (beta + root_n)``.

    ``root_n`` is the square root of the coordinate's sum of squared gradients. A weight is exactly 0
    unless the magnitude of its accumulator ``z`` exceeds ``l1``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0

    def weights(self, z: np.ndarray, root_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + root_n) / self.alpha + self.l2
        )

    def learn(
        self, z: np.ndarray, root_n: np.ndarray, values: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated ``z`` and ``root_n`` for the features of one training example."""
        weights = self.weights(z, root_n)
        gradients = np.float32(_sigmoid((weights * values).sum()) - label) * values
        new_root_n = np.sqrt(root_n * root_n + gradients * gradients)
        return z + gradients - (new_root_n - root_n) / self.alpha * weights, new_root_n


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights after L1 regularization: usually hundreds, and at most ``2 ** features.bits``."""

    features: FeatureHasher
    active: np.ndarray
    weights: np.ndarray


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit_toxicity(
    examples: DataFrame,
    hasher: FeatureHasher = FeatureHasher(),
    optimizer: Ftrl = Ftrl(),
    merges: int = 3,
    passes: int = 3,
    shard_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train a model on all examples to predict the binary ``label`` from ``text``.

    Examples are hash-partitioned into shards of about ``shard_bytes``. In each of ``merges`` rounds,
    every shard runs ``passes`` online passes from the broadcast state, and the states are averaged.

    Rows without a label are ignored, null text is treated as empty, and examples are deduplicated.
    With no examples, every score is 0.5. The model doesn't depend on the input's partitioning.
    """
    spark = examples.sparkSession
    rows = examples.select(
        text_or_empty().alias("text"), (col("label").cast("int") > 0).alias("label")
    ).dropna()
    active = np.zeros(0, np.int32)
    state = np.zeros((0, 2), np.float32)
    with scratch_scope():
        rows = stored(
            rows.withColumn("draw", xxhash64("text", "label")).dropDuplicates(["draw"])
        )
        n_shards = (
            rows.agg(F.sum(octet_length("text") + 100)).first()[0] or 0
        ) // shard_bytes + 1
        sharded = rows.withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
        # Use one task per shard. Hash partitioning would give some tasks several shards and others none.
        shards = sharded.repartitionById(n_shards, "shard").groupBy("shard")
        for _ in range(merges):
            broadcast_state = spark.sparkContext.broadcast((active, state))
            deltas = shards.applyInArrow(
                _make_shard_trainer(broadcast_state, hasher, optimizer, passes),
                FTRL_STATE_SCHEMA,
            )
            mean_exprs = (
                (F.sum(name) / n_shards).alias(name) for name in ("z", "root_n")
            )
            mean_deltas = stored(deltas.groupBy("feature").agg(*mean_exprs)).toArrow()
            dense_state = _to_dense(hasher, active, state)
            dense_state[mean_deltas["feature"].to_numpy()] += np.column_stack(
                [mean_deltas["z"], mean_deltas["root_n"]]
            )
            active = np.flatnonzero(dense_state[:, 1]).astype(np.int32)
            state = dense_state[active]
            broadcast_state.unpersist()
    weights = optimizer.weights(*state.T)
    return ToxicityModel(hasher, active[weights != 0], weights[weights != 0])


def _to_dense(
    hasher: FeatureHasher, active: np.ndarray, values: np.ndarray
) -> np.ndarray:
    dense = np.zeros((1 << hasher.bits, *values.shape[1:]), np.float32)
    dense[active] = values
    return dense


def _make_shard_trainer(
    broadcast_state, hasher: FeatureHasher, optimizer: Ftrl, passes: int
):
    def train(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        examples = list(
            zip(hasher.of(shard["text"].combine_chunks()), shard["label"].to_pylist())
        )
        active, initial_state = broadcast_state.value
        state = _to_dense(hasher, active, initial_state)
        # View each (z, root_n) pair as one complex number, so it is read and written in a single operation.
        packed_state = state.view(np.complex64).ravel()
        for indices, label in examples * passes:
            example_state = packed_state.take(indices)
            example_state.real, example_state.imag = optimizer.learn(
                example_state.real, example_state.imag, hasher.values(indices), label
            )
            packed_state.put(indices, example_state)
        # Drop new coordinates that are still far below the L1 threshold.
        output_indices = np.union1d(
            active, np.flatnonzero(np.abs(state[:, 0]) > optimizer.l1 / 6)
        )
        state[active] -= initial_state
        # Emit only non-zero deltas, so a shard's output is bounded by its own text regardless of model size.
        output_indices = output_indices[state[output_indices].any(axis=1)]
        return pa.table(
            {
                "feature": output_indices.astype(np.int32),
                "z": state[output_indices, 0],
                "root_n": state[output_indices, 1],
            }
        )

    return train


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``, which is 1 if ``score >= threshold``.

    No shuffle is needed. Null and empty texts are scored on the bias term alone. Results depend only
    on the text, so duplicate rows and null ids need no special handling. Empty input returns no rows.
    """
    shared_model = share(docs.sparkSession, model)

    @arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = shared_model.value.features
        active = shared_model.value.active
        contributions = _to_dense(
            hasher, active, shared_model.value.weights * hasher.values(active)
        )
        for texts in text_batches:
            margins = [
                contributions.take(indices).sum(dtype=np.float64)
                for indices in hasher.of(texts)
            ]
            yield pa.array(_sigmoid(np.array(margins, np.float64)))

    scored = stash_columns(docs, score=score(text_or_empty()))
    scored = scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
    return restore_columns(docs, scored, "score", "predicted")
