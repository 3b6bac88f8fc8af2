import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetring.llm.batches import get_bytes_and_offsets
from fleetring.llm.linking import find_spanning_edges
from fleetring.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    group_near_duplicates,
)
from fleetring.llm.stars import connected_components
from tests.llm.corpora import (
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_shingles(text, width):
    tokens = words((text or "").translate(ASCII_LOWER))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def cluster_brute_force(rows, width):
    shingle_sets = [make_shingles(text, width) for _, text, _ in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    for row, shingles, cluster in zip(
        rows, shingle_sets, find_connected_components(len(rows), edges)
    ):
        min_doc_id = min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        )
        yield *row, len(shingles), min_doc_id, row[0] == min_doc_id


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(odd_docs, width):
    actual = group_near_duplicates(odd_docs, MinHash(shingle_words=width)).collect()
    assert sort_rows(actual) == sort_rows(
        cluster_brute_force(make_edge_case_rows(), width)
    )


def test_block_splitting_preserves_large_cluster_with_outliers_and_chain(table):
    rng = random.Random(9)
    base = generate_text(rng, 80)
    chain = [generate_text(rng, 80)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts = (
        [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(300)]
        + chain
        + [base] * 50
    )
    texts += ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    rng.shuffle(texts)
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    actual = group_near_duplicates(
        table(rows), MinHash(shingle_words=2, block_bytes=12_000)
    ).collect()
    assert sort_rows(actual) == sort_rows(cluster_brute_force(rows, 2))


def test_large_duplicate_group_produces_about_one_edge_per_node(table):
    rows = [(1, node, 100, b"x" * 100) for node in range(3000)]
    members = table(rows, "group long, node long, weight int, payload binary")

    def match_all(payloads):
        return lambda node, candidates: np.ones(len(candidates), bool)

    edges = find_spanning_edges(
        members.drop("payload"), members.select("node", "payload"), match_all, 30_000
    ).collect()
    assert len(edges) < 3500 and len(find_connected_components(3000, edges)[0]) == 3000


def test_deduplication_keeps_exactly_one_row_per_cluster(odd_docs):
    clustered_rows = list(cluster_brute_force(make_edge_case_rows(), 5))
    expected = [
        *{row[:3] for row in clustered_rows if row[3] and row[5]},
        *(row[:3] for row in clustered_rows if not row[3]),
    ]
    assert sort_rows(drop_near_duplicates(odd_docs).collect()) == sort_rows(expected)


def test_minhash_jaccard_estimate_has_mean_and_std_of_independent_hashes():
    scheme = MinHash(shingle_words=1)
    texts = [
        " ".join(f"{pair}w{i}" for i in range(start, start + 90))
        for pair in range(400)
        for start in (0, 10)
    ]
    signatures = get_bytes_and_offsets(
        scheme.signatures(*scheme.shingle_sets(pa.array(texts)))
    )[0].reshape(400, 2, -1)
    jaccard_estimates = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert jaccard_estimates.std() == pytest.approx(
        (0.8 * 0.2 / scheme.n_hashes) ** 0.5, rel=0.15
    )


def test_connected_components_match_reference_on_graph_with_long_path(table):
    rng = random.Random(10)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)),
        (7, 7),
    ]
    expected = {
        node: min(component)
        for node, component in enumerate(find_connected_components(300, edges))
        if node != min(component)
    }
    assert sorted(
        map(tuple, connected_components(table(edges, "a long, b long")).collect())
    ) == sorted(expected.items())
