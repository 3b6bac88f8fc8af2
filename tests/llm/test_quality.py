import math
import random
import re
from collections import Counter

import pytest

from fleetring.llm import plans
from fleetring.llm.quality import (
    STATISTIC_COLUMNS,
    LikelihoodRatio,
    drop_low_quality,
    fit_likelihood_ratio,
    evaluate_quality,
)
from tests.comparing import executed_plans
from tests.llm.corpora import sort_rows, make_edge_case_rows, words


def compute_quality_stats(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 10 or 100 * n_repeated_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_statistics_and_base_rules_match_reference(table):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (100 + i, "".join(rng.choices(["a ", "b ", "c\n"], k=i)), "s")
        for i in range(60)
    ]
    docs = table(rows)
    neutral_model = LikelihoodRatio([0])
    for row in evaluate_quality(docs, neutral_model).collect():
        assert tuple(
            row[name] for name in (*STATISTIC_COLUMNS, "base_failed")
        ) == compute_quality_stats(row.text)
        assert (row.kept, row.score) == (not row.base_failed, 0)
    passing_rows = [row for row in rows if not compute_quality_stats(row[1])[-1]]
    assert sort_rows(drop_low_quality(docs, neutral_model).collect()) == sort_rows(
        passing_rows
    )


def test_score_is_mean_multinomial_log_likelihood_ratio(table):
    texts = ["the cat sat, the dog ran. " * 9, "a cat ran. " * 7, "buy$$$ now$$$ " * 30]
    docs = table([(i, text, "s") for i, text in enumerate(texts)])

    def extract_ngrams(text):
        tokens = words(text)
        return [
            *tokens,
            *zip(tokens, [*tokens[1:], None]),
            *((token[-3:],) for token in tokens),
        ]

    raw_counts, trusted_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, texts[:2])
    )
    scale = trusted_counts.total() / raw_counts.total()
    for row in evaluate_quality(
        docs, fit_likelihood_ratio(docs, docs.filter("doc_id < 2"))
    ).collect():
        log_ratios = [
            math.log((trusted_counts[ngram] + 10) / (raw_counts[ngram] * scale + 10))
            for ngram in extract_ngrams(row.text)
        ]
        assert row.score == pytest.approx(sum(log_ratios) / len(log_ratios), abs=1e-3)


def test_query_plan_size_does_not_grow_with_model_size(odd_docs):
    def get_max_plan_length(n_buckets):
        with executed_plans(odd_docs.sparkSession) as physical_plans:
            drop_low_quality(odd_docs, LikelihoodRatio([-100] * n_buckets)).collect()
        return max(map(len, physical_plans))

    assert get_max_plan_length(1 << 16) < 2 * get_max_plan_length(1)


def test_empty_trusted_corpus_produces_neutral_model(odd_docs):
    assert set(fit_likelihood_ratio(odd_docs, odd_docs.limit(0), 32).log_ratios) == {0}


def test_predictions_match_labels_on_held_out_documents(spark, data_root):
    docs, labels = (
        plans.read(spark, data_root / "sf0.01", name)
        for name in ("documents", "labels")
    )
    labelled_docs = docs.join(labels, "doc_id")
    model = fit_likelihood_ratio(
        docs, labelled_docs.filter("quality = 1 AND doc_id % 2 = 0")
    )
    predictions = (
        evaluate_quality(labelled_docs.filter("doc_id % 2 = 1"), model)
        .filter("NOT base_failed")
        .collect()
    )
    assert {row.quality for row in predictions} == {0, 1}
    assert sum(row.kept == bool(row.quality) for row in predictions) >= 0.99 * len(
        predictions
    )
