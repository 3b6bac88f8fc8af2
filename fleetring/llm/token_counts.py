"""Compute the exact token count of every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own text. So, of all tokens ending at a given position, exactly one can follow the last token
of the preceding prefix, and ``count[end] = count[start of that token] + 1``.
"""

import json
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from operator import sub
from os.path import commonprefix
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    element_at,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)
from tokenizers.models import BPE
from tokenizers.normalizers import NFC
from tokenizers.pre_tokenizers import ByteLevel

from fleetring.llm import batches
from fleetring.llm.columns import text_or_empty
from fleetring.llm.frames import restore_columns, stash_columns, share
from fleetring.llm.vocabulary import Vocabulary, WordCache

GOES_ON, ENDS = 1, 2
PAIR_CACHE_SIZE = 1 << 18
# The characters that byte-level vocabularies use for the UTF-8 continuation bytes 0x80 to 0xBF.
CONTINUATION_BYTE_CHARS = frozenset(
    map(chr, [*range(0xA1, 0xC0), *range(0x122, 0x144)])
)


class _TokenPairCache:
    """Cache of bit flags for whether a token can follow another mid-word (``GOES_ON``) or word-finally (``ENDS``)."""

    def __init__(self, vocabulary: Vocabulary):
        model_config = json.loads(vocabulary.tokenizer.to_str())["model"]
        self._tokens = model_config["vocab"]
        mid_word_model = BPE(
            model_config["vocab"], [tuple(pair) for pair in model_config["merges"]]
        )
        self._models = [
            (GOES_ON, mid_word_model, ""),
            (ENDS, vocabulary.tokenizer.model, vocabulary.word_end),
        ]
        if any(
            byte + suffix not in self._tokens
            for byte in ByteLevel.alphabet()
            for _, _, suffix in self._models
        ):
            raise ValueError("prefix counts need a token for every byte")
        # Keyed by right token, then left token. The left token is empty at the start of a word.
        self.known: defaultdict[str, dict[str, int]] = defaultdict(dict)
        self._n_known = 0

    def learn(self, left: str, right: str) -> int:
        self._n_known += 1
        if self._n_known % PAIR_CACHE_SIZE == 0:
            self.known.clear()
        flags = 0
        for flag, model, suffix in self._models:
            expected = [left, right + suffix] if left else [right + suffix]
            if (
                right + suffix in self._tokens
                and [token.value for token in model.tokenize(left + right)] == expected
            ):
                flags |= flag
        self.known[right][left] = flags
        return flags


class _PieceTable:
    """Dynamic programming table for one piece of a word. Rows for a prefix shared with the next piece are reused."""

    def __init__(self, pair_cache: _TokenPairCache):
        self._pairs, self._symbols = pair_cache, ""
        # Per prefix: the last token and token count if the word continues, and the count if it ends there.
        self._last = [""]
        self._going_on = [0]
        self._ended = [0]

    def counts(self, symbols: str) -> list[int]:
        """Return the token count of each prefix of ``symbols``, starting with the empty prefix."""
        if symbols == self._symbols:
            return self._ended
        n_reused = 1
        for old, new in zip(self._symbols, symbols):
            if old != new:
                break
            n_reused += 1
        last_tokens = self._last
        mid_word_counts = self._going_on
        word_end_counts = self._ended
        cached_flags = self._pairs.known
        del (
            last_tokens[n_reused:],
            mid_word_counts[n_reused:],
            word_end_counts[n_reused:],
        )
        self._symbols = symbols
        for end in range(n_reused, len(symbols) + 1):
            start, pending_flags = end, GOES_ON | ENDS
            while pending_flags:
                start -= 1
                token = symbols[start:end]
                if (flags := cached_flags[token].get(last_tokens[start])) is None:
                    flags = self._pairs.learn(last_tokens[start], token)
                if flags & GOES_ON:
                    last_tokens.append(intern(token))
                    mid_word_counts.append(mid_word_counts[start] + 1)
                if flags & ENDS:
                    word_end_counts.append(mid_word_counts[start] + 1)
                pending_flags ^= flags
        return word_end_counts


class PrefixCounter:
    """Prefix token counter for a byte-level BPE vocabulary that marks word ends and drops whitespace."""

    def __init__(self, vocabulary: Vocabulary):
        if not vocabulary.word_end:
            raise ValueError("prefix counts need a BPE vocabulary that marks word ends")
        self._vocabulary = vocabulary
        self._memo = WordCache(pa.int16())

    @cached_property
    def _piece_tables(self) -> tuple[_PieceTable, _PieceTable]:
        """One table for word-initial pieces, which arrive in alphabetical order, and one for all other pieces."""
        pair_cache = _TokenPairCache(self._vocabulary)
        return _PieceTable(pair_cache), _PieceTable(pair_cache)

    def tables(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the token counts of its prefixes of 0, 1, 2, ... code points."""
        data, offsets = batches.get_bytes_and_offsets(texts)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        lead_bytes = data[char_starts]
        offsets = np.searchsorted(char_starts, offsets)
        deltas = np.zeros(len(lead_bytes), np.int32)
        in_word = (lead_bytes != 0x20) & ((lead_bytes < 0x09) | (lead_bytes > 0x0D))
        deltas[in_word] = self._memo.expand(batches.split_words(texts), self._steps)[0]
        counts = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        offsets += np.arange(len(offsets))
        counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)

    def _steps(self, word: str) -> list[int]:
        """Return the change in token count at each character of a word."""
        if (pieces := self._pieces(word)) is None:
            counts = self._recounted(word)
            return [*map(sub, counts[1:], counts)]
        deltas, (table, other_table) = [], self._piece_tables
        for symbols in pieces:
            counts, table = table.counts(symbols), other_table
            if not symbols.isascii():
                counts = [
                    count
                    for count, symbol in zip(counts, symbols + " ")
                    if symbol not in CONTINUATION_BYTE_CHARS
                ]
            deltas += map(sub, counts[1:], counts)
        return deltas

    def _pieces(self, word: str) -> list[str] | None:
        """Return the byte symbols of a word's pre-tokenized pieces, or None if a prefix may split differently.

        Every prefix must split into a truncation of the same pieces. That doesn't hold inside a
        contraction or special token, or where normalization composes or removes characters.
        """
        vocabulary = self._vocabulary
        if "'" in word or not word.isprintable():
            return None
        if (pieces := vocabulary.plain_pieces(word)) is not None:
            return pieces
        normalize = (
            vocabulary.tokenizer.normalizer.normalize_str
            if vocabulary.tokenizer.normalizer
            else str
        )
        normalized = normalize(word)
        if [*normalized] != [*map(normalize, word)] or any(
            token in word for token in vocabulary.special_tokens
        ):
            return None
        return [
            symbols
            for symbols, _ in vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]

    def _recounted(self, word: str) -> list[int]:
        """Return prefix token counts for a word whose prefixes normalize or split differently from the full word.

        Each prefix shares all but its last few tokens with the full word, so only that tail is
        re-encoded. The lookback grows if the tail's first tokens don't match, or if the tail starts
        among combining marks that normalization composes or reorders.
        """
        tokenizer = self._vocabulary.tokenizer
        encoding = tokenizer.encode(word, add_special_tokens=False)
        ids = encoding.ids
        starts = [0, *(start for start, _ in encoding.offsets[1:])]
        stable_offset = (
            _normalization_stable_offset(word)
            if any(map(unicodedata.combining, word))
            else 0
        )

        def count_tokens(end: int, lookback: int) -> int:
            n_shared = bisect_left(
                starts, starts[max(bisect_left(starts, end) - lookback, 0)]
            )
            start = starts[n_shared]
            tail_ids = tokenizer.encode(word[start:end], add_special_tokens=False).ids
            is_safe_split = start > stable_offset or not unicodedata.combining(
                word[start]
            )
            tail_matches = (
                is_safe_split and tail_ids[:2] == ids[n_shared : n_shared + 2]
            )
            return (
                n_shared + len(tail_ids)
                if tail_matches or n_shared == 0
                else count_tokens(end, 4 * lookback)
            )

        return [0, *(count_tokens(end, 6) for end in range(1, len(word))), len(ids)]


def _normalization_stable_offset(word: str) -> int:
    """Return the offset from which NFC normalization leaves the word unchanged."""
    return len(word) - len(commonprefix([word[::-1], NFC().normalize_str(word)[::-1]]))


def count_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prefix_tokens``, whose element ``i`` counts the tokens of the first ``i`` code points, and ``n_tokens``.

    Each count matches tokenizing that prefix on its own, without adding special tokens. Counts can
    decrease as a word is completed. Texts are processed in full and no shuffle is needed. Null text
    is treated as empty and yields ``[0]``. Results depend only on the text, so duplicate rows and
    null ids need no special handling. Empty input returns no rows.
    """
    counter = share(docs.sparkSession, PrefixCounter(Vocabulary(tokenizer_file)))

    def add_prefix_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(record_batches, "text"):
            yield batch.append_column(
                "prefix_tokens", counter.value.tables(batch["text"])
            ).drop_columns("text")

    rows = stash_columns(docs, text=text_or_empty())
    schema = (
        rows.drop("text")
        .withColumn("prefix_tokens", lit(None).cast("array<int>"))
        .schema
    )
    with_counts = rows.mapInArrow(add_prefix_counts, schema).withColumn(
        "n_tokens", element_at("prefix_tokens", -1).cast("long")
    )
    return restore_columns(docs, with_counts, "prefix_tokens", "n_tokens")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the full text if it is shorter."""
    return col("prefix_tokens")[
        greatest(least(lit(n_chars), size("prefix_tokens") - 1), lit(0))
    ]


def max_chars_within_budget(budget: Column | int) -> Column:
    """Return the length of the longest prefix that has at most ``budget`` tokens."""
    return array_max(
        transform(
            "prefix_tokens", lambda count, i: when(count <= budget, i).otherwise(0)
        )
    )


def truncate_to_tokens(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that has at most ``budget`` tokens."""
    return F.left(text_or_empty(), max_chars_within_budget(budget))
