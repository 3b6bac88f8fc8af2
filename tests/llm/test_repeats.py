import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetring.llm.bwt import compute_bounded_lcp, build_suffix_array
from fleetring.llm.repeats import RepeatSearchConfig, find_repeats, remove_repeats
from tests.llm.corpora import (
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def find_repeats_brute_force(rows, window_size):
    ranked_texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, _ in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_texts):
        for offset in range(len(data) - window_size + 1):
            min_rank_by_window.setdefault(data[offset : offset + window_size], rank)
    for row, (rank, data) in zip(rows, ranked_texts):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if min_rank_by_window[data[offset : offset + window_size]] < rank:
                removal_mask[offset : offset + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield *row, spans, sum(removal_mask), bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_repeats(docs_df, config):
    repeat_rows = find_repeats(docs_df, config).collect()
    return sort_rows(
        (*row[:3], list(map(tuple, row.spans)), *row[4:]) for row in repeat_rows
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    data=st.lists(st.sampled_from([0, 1, 1, 255]), min_size=1, max_size=80).map(bytes),
    limit=st.integers(1, 25),
)
def test_bounded_lcp_matches_brute_force(data, limit):
    block = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(block, limit)
    rotations = [
        (data * (limit + 1))[offset : offset + limit] for offset in suffix_array
    ]
    assert rotations == sorted(rotations) and sorted(suffix_array) == list(
        range(len(data))
    )
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])),
    ]
    assert compute_bounded_lcp(block[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(50, 3000, 500),
        RepeatSearchConfig(min_bytes=13),
    ],
)
def test_find_repeats_matches_brute_force(odd_docs, search):
    assert collect_repeats(odd_docs, search) == sort_rows(
        find_repeats_brute_force(make_edge_case_rows(), search.min_bytes)
    )


def test_splitting_frequent_passage_preserves_boundary_matches(table):
    rng = random.Random(11)
    passage = generate_text(rng, 30)
    affixes = [generate_text(rng, 3) for _ in range(150)]
    rows = [
        (
            i,
            rng.choice(affixes)
            + apply_random_edits(rng, passage, i % 2)
            + rng.choice(affixes),
            "s",
        )
        for i in range(400)
    ]
    min_length_text = "0123456789" * 5
    rows += [
        (900, min_length_text, "s"),
        (901, "x" + min_length_text, "s"),
        (902, min_length_text[:49] + "y", "s"),
    ]
    rng.shuffle(rows)
    assert collect_repeats(
        table(rows), RepeatSearchConfig(50, 10_000, 4000)
    ) == sort_rows(find_repeats_brute_force(rows, 50))


def test_remove_repeats_leaves_unrelated_texts_unchanged(table):
    rows = [(i, generate_text(random.Random(i), 50), "s") for i in range(5)]
    assert sort_rows(remove_repeats(table(rows)).collect()) == sort_rows(rows)


def test_remove_repeats_drops_partial_utf8_characters(table):
    rows = make_edge_case_rows() + [
        (90, "ä" + "q" * 25 + "r" * 30 + "😀", "s"),
        (91, "so Ĥ" + "q" * 25 + "r" * 30 + "😁!", "s"),
    ]
    expected = []
    for doc_id, text, source, spans, _, _ in find_repeats_brute_force(rows, 50):
        data, bounds = (text or "").encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        segments = (
            data[start:end].decode(errors="ignore")
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        expected.append((doc_id, "".join(segments), source))
    assert (91, "so !", "s") in expected
    assert sort_rows(remove_repeats(table(rows)).collect()) == sort_rows(expected)
