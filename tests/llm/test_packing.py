import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetring.llm import plans
from fleetring.llm.packing import (
    BestFitConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_placements,
)
from fleetring.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import sort_rows, make_edge_case_rows


def pack_sequentially(lengths, config):
    bins = []
    for length in sorted(lengths, reverse=True):
        demand = np.array([length, 1, length**2])
        residuals = [
            config.capacity - [sum(sizes), len(sizes), sum(size**2 for size in sizes)]
            for sizes in bins
        ]
        candidate_bins = [
            i for i, residual in enumerate(residuals) if (residual >= demand).all()
        ]
        if candidate_bins:
            bins[
                min(
                    candidate_bins,
                    key=lambda i: config.slack(residuals[i][None], demand)[0],
                )
            ].append(length)
        else:
            bins.append([length])
    return bins


@pytest.mark.parametrize("rule", ["dot", "norm"])
@pytest.mark.parametrize(
    "limits", [{}, {"documents": 3}, {"attention": 900, "weights": (1, 1, 1)}]
)
def test_plan_matches_sequential_best_fit_decreasing(rule, limits):
    rng = random.Random(8)
    config = BestFitConfig(tokens=50, rule=rule, **limits)
    lengths = [
        min(int(rng.expovariate(1 / 14)) + 1, config.longest_piece) for _ in range(300)
    ]
    bins = defaultdict(list)
    for placement in plan_placements(Counter(lengths), config):
        for piece_index in range(placement.n_pieces):
            bins[placement.first_sequence + piece_index % placement.n_sequences].append(
                placement.length
            )
    assert [bins[i] for i in range(len(bins))] == pack_sequentially(lengths, config)


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_sequences_contain_each_token_once_and_respect_capacity_limits(odd_docs, name):
    config = BestFitConfig(tokens=200, documents=4, attention=150**2)
    packed_df = pack_documents(odd_docs, resolve_tokenizer_path(name), config)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = []
    for row in packed_df.collect():
        token_ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[
            row.offset : row.offset + row.length
        ]
        actual.append((row.doc_id, row.piece, row.start, token_ids.tolist()))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = []
    for doc_id, text, _ in make_edge_case_rows():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 150, start, token_ids[start : start + 150])
            for start in range(0, len(token_ids), 150)
        ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        lengths = np.diff([*row.offsets, len(row.ids) // 4])
        assert (
            row.offsets[0] == 0
            and (
                [lengths.sum(), len(lengths), lengths @ lengths] <= config.capacity
            ).all()
        )


def test_rejects_pieces_with_null_or_oversized_length(table):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table([(5,), (None,), (11,)], "length int"), BestFitConfig(tokens=10)
        )


def test_sequence_count_is_near_optimal_on_sample_data(spark, data_root):
    rows = plans.packed_sequences(spark, data_root / "sf0.01").collect()
    assert (
        len({row.sequence_id for row in rows})
        <= 1.003 * sum(row.length for row in rows) / plans.CONTEXT_TOKENS + 1
    )
