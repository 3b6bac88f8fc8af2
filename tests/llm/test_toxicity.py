import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from fleetring.llm import plans
from fleetring.llm.toxicity import (
    FeatureHasher,
    Ftrl,
    _make_shard_trainer,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import make_edge_case_rows, generate_text

EXAMPLES_SCHEMA = "text string, label int"


def generate_labelled_examples(rng, count):
    """Yield synthetic (text, label) pairs. Positives contain a toxic word or a skip-gram of two benign words."""
    for _ in range(count):
        variant = rng.randrange(6)
        phrase = [
            "Grobnik!",
            f"go {generate_text(rng, 1)} away",
            "go",
            "away",
            f"away {generate_text(rng, 5)} go",
            "",
        ][variant]
        yield f"{generate_text(rng, 8)} {phrase} {generate_text(rng, 8)}", int(
            variant < 2
        )


def test_ftrl_updates_match_published_algorithm():
    rng = random.Random(6)
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    z = [0.0] * 4
    n = [0.0] * 4
    state = np.zeros((2, 4))
    for _ in range(200):
        values = [rng.choice([0, 0.3, 1]) for _ in range(4)]
        label = rng.randrange(2)
        weights = [
            (
                0
                if abs(z[i]) <= 0.3
                else -(z[i] - math.copysign(0.3, z[i]))
                / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
            )
            for i in range(4)
        ]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - label
        for i, value in enumerate(values):
            squared_grad_sum = n[i] + (error * value) ** 2
            z[i] += (
                error * value
                - (math.sqrt(squared_grad_sum) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] = squared_grad_sum
        state = optimizer.learn(*state, np.array(values), label)
    assert state[0] == pytest.approx(z, abs=1e-4) and state[1] ** 2 == pytest.approx(
        n, abs=1e-4
    )


def test_hashes_words_stems_and_skip_grams_ignoring_case_and_punctuation():
    plain, punctuated, empty = FeatureHasher().of(
        pa.array(["a b c d é", " A, b «C» (d)\nÉ! ", ""])
    )
    assert plain.tolist() == punctuated.tolist() and len(plain) == 1 + 2 * 5 + 4 + 3 + 2
    assert empty.tolist() == [0]


def test_sharded_training_learns_sparse_model_of_words_and_skip_grams(table):
    rng = random.Random(7)
    train_rows = [
        *generate_labelled_examples(rng, 3000),
        (None, 0),
        ("unlabelled", None),
    ]
    model = fit_toxicity(
        table(train_rows + train_rows[:100], EXAMPLES_SCHEMA), shard_bytes=300_000
    )
    assert 0 < len(model.active) < 1000
    test_rows = [
        *generate_labelled_examples(rng, 500),
        ("word " * 100_000 + "grobnik", 1),
    ]
    scored_rows = score_toxicity(table(test_rows, EXAMPLES_SCHEMA), model).collect()
    assert sum(row.predicted == row.label for row in scored_rows) >= 0.98 * len(
        test_rows
    )
    assert max(scored_rows, key=lambda row: len(row.text)).predicted == 1


def test_shard_trainer_emits_only_local_features_for_large_model():
    hasher = FeatureHasher()
    active_features = np.arange(0, 1 << hasher.bits, 16, dtype=np.int32)
    broadcast_state = SimpleNamespace(
        value=(active_features, np.ones((len(active_features), 2), np.float32))
    )
    texts, labels = zip(*generate_labelled_examples(random.Random(8), 20))
    updates = _make_shard_trainer(broadcast_state, hasher, Ftrl(), 3)(
        pa.table({"text": texts, "label": labels, "draw": range(20)})
    )
    shard_features = np.concatenate([*hasher.of(pa.array(texts))])
    assert (
        set(np.intersect1d(shard_features, active_features))
        <= set(updates["feature"].to_pylist())
        <= set(shard_features)
    )


def test_empty_training_set_scores_all_rows_one_half(table, odd_docs):
    scored_rows = score_toxicity(
        odd_docs, fit_toxicity(table([], EXAMPLES_SCHEMA), merges=1)
    ).collect()
    assert [row.score for row in scored_rows] == [0.5] * len(make_edge_case_rows())


def test_recall_and_precision_on_held_out_sample_documents(spark, data_root):
    scored_df = plans.toxicity_scores(spark, data_root / "sf0.1")
    rows = (
        scored_df.filter("held_out")
        .join(plans.read(spark, data_root / "sf0.1", "labels"), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
