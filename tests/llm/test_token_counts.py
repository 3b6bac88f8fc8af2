import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetring.llm.plans import TOKENIZER_FILE
from fleetring.llm.token_counts import (
    PrefixCounter,
    max_chars_within_budget,
    count_prefix_tokens,
    tokens_in_prefix,
    truncate_to_tokens,
)
from fleetring.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    "the",
    "ing",
    "Tion",
    "a",
    " ",
    "\n",
    "'",
    "re",
    "s",
    "ll",
    "!",
    "...",
    "7",
]
EDGE_CASE_FRAGMENTS += ["é", "e\u0301", "\u0323", "İ", "Σ"]
EDGE_CASE_FRAGMENTS += [
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "日本",
    "😀",
    "\u1112\u1161\u11ab",
    "<|endoftext|>",
    "<|",
    "</w>",
    "K",
]
TEXT_STRATEGY = st.one_of(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
    st.text(max_size=30),
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(resolve_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def counter(vocabulary):
    return PrefixCounter(vocabulary)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=3))
def test_prefix_counts_match_encoding_each_prefix_separately(
    counter, vocabulary, encode, texts
):
    expected = [
        [len(encode(text[:end])) for end in range(len(text) + 1)] for text in texts
    ]
    assert counter.tables(pa.array(texts)).to_pylist() == expected
    assert vocabulary.encode(pa.array(texts))[0].tolist() == [
        token for text in texts for token in encode(text)
    ]


def test_latin_character_tokenization_matches_reference_tokenizer(
    counter, vocabulary, encode
):
    texts = [f"a{char}b!{char}{char}1" for char in map(chr, range(0x380))]
    expected = [
        [len(encode(text[:end])) for end in range(len(text) + 1)] for text in texts
    ]
    assert counter.tables(pa.array(texts)).to_pylist() == expected
    assert vocabulary.encode(pa.array(texts))[0].tolist() == [
        token for text in texts for token in encode(text)
    ]


def test_prefix_counts_handle_runs_of_combining_marks(counter, encode):
    # Synthetic, deliberately corrupted text.
    rng = random.Random(4)
    chars = [
        "a",
        "E",
        "o",
        "!",
        "'",
        "क",
        *"\u0301\u0302\u0316\u0323\u0336\u0344\u094d\u0e48",
    ]
    texts = [
        "".join(rng.choice(chars) * rng.choice([1, 1, 2, 15]) for _ in range(6))
        for _ in range(400)
    ]
    expected = [
        [len(encode(text[:end])) for end in range(len(text) + 1)] for text in texts
    ]
    assert counter.tables(pa.array(texts)).to_pylist() == expected


def test_counts_long_run_of_ordered_combining_marks_in_bounded_time(counter, encode):
    text = "e" + "\u0301" * 20_000
    [counts] = counter.tables(pa.array([text])).to_pylist()
    assert counts[1::2000] == [
        len(encode(text[:end])) for end in range(1, len(text) + 1, 2000)
    ]


def test_reencodes_words_after_cache_eviction(encode, monkeypatch):
    monkeypatch.setattr("fleetring.llm.vocabulary.MEMO_BYTES", 1000)
    vocabulary = Vocabulary(resolve_tokenizer_path(TOKENIZER_FILE))
    for _, text, _ in make_edge_case_rows():
        assert vocabulary.encode(pa.array([text or ""]))[0].tolist() == encode(text)


def test_total_token_counts_match_reference_tokenizer(odd_docs, encode):
    count_rows = count_prefix_tokens(
        odd_docs, resolve_tokenizer_path(TOKENIZER_FILE)
    ).collect()
    assert len(count_rows) == len(make_edge_case_rows())
    for row in count_rows:
        assert (row.n_tokens, len(row.prefix_tokens)) == (
            len(encode(row.text)),
            len(row.text or "") + 1,
        )


def test_token_budget_expressions_match_reference_tokenizer(table, encode):
    rows = [
        (1, "Internationalization isn't straightforward, unfortunately.", "s"),
        (2, None, "s"),
        (3, "hi", "s"),
    ]
    counts_df = count_prefix_tokens(table(rows), resolve_tokenizer_path(TOKENIZER_FILE))
    result_df = counts_df.select(
        "text", tokens_in_prefix(9), max_chars_within_budget(5), truncate_to_tokens(5)
    )
    for text, prefix_token_count, max_chars, truncated_text in result_df.collect():
        text = text or ""
        assert prefix_token_count == len(encode(text[:9]))
        assert max_chars == max(
            end for end in range(len(text) + 1) if len(encode(text[:end])) <= 5
        )
        assert truncated_text == text[:max_chars]


def test_rejects_vocabulary_without_end_of_word_markers():
    with pytest.raises(ValueError, match="word ends"):
        PrefixCounter(Vocabulary(resolve_tokenizer_path("byte_bpe_50k.json")))
