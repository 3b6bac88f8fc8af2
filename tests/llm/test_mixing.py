import random
from collections import Counter

import pytest

from fleetring.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpora import sort_rows, make_edge_case_rows, generate_text, words


def allocate_budget(sizes, weights, budget, epochs):
    capped_sources = set()
    while True:
        remaining_budget = budget - sum(
            epochs * sizes[source] for source in capped_sources
        )
        budget_per_weight = remaining_budget / (
            sum(weights[source] for source in sizes if source not in capped_sources)
            or 1
        )
        targets = {
            source: (
                epochs * sizes[source]
                if source in capped_sources
                else budget_per_weight * weights[source]
            )
            for source in sizes
        }
        sources_over_cap = {
            source for source in sizes if targets[source] > epochs * sizes[source]
        }
        if not sources_over_cap:
            return targets
        capped_sources |= sources_over_cap


def assert_mix_matches_targets(plan_rows, rows, weights, budget_ratio=1.0, epochs=3):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for (_, text, source), count in Counter(rows).items():
        sizes[source] += count * len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], count * len(words(text)))
    targets = allocate_budget(
        sizes, weights, budget_ratio * sum(sizes.values()), epochs
    )
    assert sort_rows(row[:3] for row in plan_rows) == sort_rows(rows)
    for row in plan_rows:
        assert (row.size, row.source_size) == (len(words(row.text)), sizes[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= epochs
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6


def test_plan_meets_water_filling_targets_regardless_of_partitioning(odd_docs):
    sources = sorted(
        {source for _, _, source in make_edge_case_rows()},
        key=lambda source: (source is None, source or ""),
    )
    plan_rows = plan_mix(odd_docs, cyclic_weights([5, 2, 1])).collect()
    assert_mix_matches_targets(
        plan_rows,
        make_edge_case_rows(),
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)},
    )
    repartitioned_rows = plan_mix(
        odd_docs.repartition(5), cyclic_weights([5, 2, 1])
    ).collect()
    assert sort_rows(repartitioned_rows) == sort_rows(plan_rows)


def test_excess_budget_samples_each_weighted_source_up_to_epoch_cap(odd_docs):
    weights = {"s1": 1, None: 4}
    assert_mix_matches_targets(
        plan_mix(odd_docs, named_weights(weights), 9.0, 2).collect(),
        make_edge_case_rows(),
        Counter(weights),
        9.0,
        2,
    )


def test_mix_repeats_rows_as_planned_and_varies_with_seed(table):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, rng.randint(1, 30)), "hot" if i % 5 else "rare")
        for i in range(2000)
    ]
    docs, weights = table(rows), {"hot": 1, "rare": 1}
    plan_rows = plan_mix(docs, named_weights(weights)).collect()
    assert_mix_matches_targets(plan_rows, rows, weights)
    expected = sort_rows(row[:3] for row in plan_rows for _ in range(row.copies))
    assert sort_rows(mix_sources(docs, named_weights(weights)).collect()) == expected
    assert (
        sort_rows(mix_sources(docs, named_weights(weights), seed=1).collect())
        != expected
    )
