"""Public tokenizer files, made ready for use in tasks."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetring.llm import batches

MEMO_BYTES = 48 << 20
# Below this code point there are no combining marks, so each character normalizes by itself.
PLAIN_CHARS = 0x300


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in the folder, which defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Remembers a list of integers for each word, in Arrow arrays of bounded size."""

    def __init__(self, number_type: pa.DataType):
        self._words = pa.array([], pa.string())
        self._lists = pa.array([], pa.list_(number_type))

    def expand(
        self, words: batches.TokenizedTexts, compute: Callable[[str], list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The lists of all the words, end to end, and each text's offset.

        New words go to ``compute`` in alphabetical order, so that neighbours share their prefixes.
        """
        if self._words.nbytes + self._lists.nbytes > MEMO_BYTES:
            # Common words are met early, so the older half is the one to keep.
            self._words, self._lists = (
                self._words[: len(self._words) // 2],
                self._lists[: len(self._words) // 2],
            )
        vocabulary = words.vocabulary.cast(pa.string())
        entry = np.full(len(vocabulary) + 1, -1)
        entry[
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        ] = np.arange(len(self._words))
        new = np.flatnonzero(entry[:-1] < 0)
        new = new[pc.sort_indices(pc.ascii_lower(vocabulary.take(new))).to_numpy()]
        entry[new] = len(self._words) + np.arange(len(new))
        computed = pa.array(
            map(compute, vocabulary.take(new).to_numpy(zero_copy_only=False)),
            self._lists.type,
        )
        self._words = pa.concat_arrays([self._words, vocabulary.take(new)])
        self._lists = pa.concat_arrays([self._lists, computed])

        offsets = self._lists.offsets.to_numpy()
        starts = offsets[entry].take(words.codes)
        lengths = (offsets[entry + 1] - offsets[entry]).take(words.codes)
        values = self._lists.values.to_numpy().take(
            batches.concat_ranges(starts, lengths)
        )
        return values, batches.lengths_to_offsets(lengths)[words.offsets]


class Vocabulary:
    """A ``tokenizers`` JSON file. It is read where the job is set up and broadcast, so executors need no copy."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.word_end: str = (
            json.loads(self.definition)["model"].get("end_of_word_suffix") or ""
        )
        self._memo = WordCache(pa.int32())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def special_tokens(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _plain_rules(self) -> tuple[Callable, Callable, list[str], list[str]]:
        """The file's own split pattern, and the normal form and byte symbols of each plain character."""
        tokenizer = self.tokenizer
        chars = [*map(chr, range(PLAIN_CHARS))]
        normal = [
            tokenizer.normalizer.normalize_str(char) if tokenizer.normalizer else char
            for char in chars
        ]
        spelling = ByteLevel(add_prefix_space=False, use_regex=False)
        symbols = [spelling.pre_tokenize_str(char)[0][0] for char in chars]
        opens_special = {token[0] for token in self.special_tokens}
        plain = "".join(
            char
            for char, form in zip(chars, normal)
            if form in chars and char not in opens_special
        )
        match json.loads(self.definition)["pre_tokenizer"]:
            case {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            }:
                return (
                    re.compile(f"[{re.escape(plain)}]*").fullmatch,
                    regex.compile(pattern).findall,
                    normal,
                    symbols,
                )
        return lambda word: False, None, normal, symbols

    def plain_pieces(self, word: str) -> list[str] | None:
        """The byte symbols of the pieces that a word is encoded in; None unless its characters are plain.

        The library takes three times as long to split a word as to encode the pieces.
        """
        is_plain, split, normal, symbols = self._plain_rules
        return (
            [piece.translate(symbols) for piece in split(word.translate(normal))]
            if is_plain(word)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts, end to end and without special tokens, and each text's offset.

        A vocabulary that marks word ends drops white space and encodes each word by itself, so
        each distinct word is encoded only once.
        """
        if self.word_end:
            return self._memo.expand(
                batches.split_words(texts),
                partial(self._word_ids, self.tokenizer.model.tokenize),
            )
        lists = pa.array(map(self._ids, texts.to_pylist()), pa.large_list(pa.int32()))
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, tokenize: Callable, word: str) -> list[int]:
        pieces = self.plain_pieces(word)
        return (
            self._ids(word)
            if pieces is None
            else [token.id for piece in pieces for token in tokenize(piece)]
        )
