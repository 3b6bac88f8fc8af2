import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col

from fleetring.llm.fingerprints import (
    CHAR_TOKEN_PATTERN,
    Syncmers,
    digest,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import make_edge_case_rows, generate_text


def spark_xxhash(tokens):
    seed = 42
    for token in tokens:
        seed = xxhash.xxh64_intdigest(
            xxhash.xxh64_intdigest(token.encode(), 42).to_bytes(8, "little"), seed
        )
    return seed - (seed >> 63 << 64)


@pytest.mark.parametrize(
    "scheme", [Syncmers(), Syncmers(12, 3, CHAR_TOKEN_PATTERN), Syncmers(k=4, s=3)]
)
def test_fingerprints_match_closed_syncmers(odd_docs, scheme):
    k, s = scheme.k, scheme.s
    actual = fingerprint_documents(odd_docs, scheme).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        tokens = re.findall(scheme.unit, row.text or "", re.ASCII)
        smer_hashes = [
            spark_xxhash(tokens[i : i + s]) for i in range(len(tokens) - s + 1)
        ]
        windows = [smer_hashes[i : i + k - s + 1] for i in range(len(tokens) - k + 1)]
        starts = [
            i
            for i, window in enumerate(windows)
            if min(window) in (window[0], window[-1])
        ]
        kmer_hashes = [spark_xxhash(tokens[i : i + k]) for i in starts]
        assert tuple(row.fingerprint) == (
            (starts, kmer_hashes) if starts else ([0], [spark_xxhash(tokens)])
        )


def collect_pair_comparisons(table, pairs):
    scheme = Syncmers()
    pairs_df = table(
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at int, left string, right string",
    )
    pairs_df = pairs_df.withColumns(
        {side: scheme.of(col(side)) for side in ("left", "right")}
    )
    left, right = col("left"), col("right")
    comparisons = (
        fingerprint_similarity(left, right),
        digest(left) == digest(right),
        scheme.shared_passages(left, right),
    )
    result_df = pairs_df.select("at", *comparisons)
    return [row[1:] for row in sorted(result_df.collect())]


def test_similarity_reflects_text_overlap(table):
    rng = random.Random(4)
    text_a, text_b, text_c = (generate_text(rng, 300) for _ in range(3))
    pairs = [
        (text_a, text_a),
        ("", ""),
        (text_a + text_b, text_b + text_a),
        (text_a + text_b, text_a + text_c),
        (text_a, text_b),
        ("", "a"),
    ]
    actual = collect_pair_comparisons(table, pairs)
    assert [row[0] for row in actual] == pytest.approx([1, 1, 1, 1 / 3, 0, 0], abs=0.04)
    assert [row[1] for row in actual] == [left == right for left, right in pairs]


def test_locates_shared_passage_at_different_offsets(table):
    rng = random.Random(5)
    passage = generate_text(rng, 80)
    left, right = (
        f"{generate_text(rng, prefix_length)} {passage} {generate_text(rng, 40)}"
        for prefix_length in (10, 90)
    )
    [(left_start, right_start, length)] = collect_pair_comparisons(
        table, [(left, right)]
    )[0][2]
    assert (
        left.split()[left_start : left_start + length]
        == right.split()[right_start : right_start + length]
    )
    assert right_start - left_start == 80 and length >= 76
