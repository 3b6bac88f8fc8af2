"""Document fingerprinting with closed syncmers.

A k-mer is a sequence of ``k`` tokens, by default words. It is a closed syncmer if its s-mer
(substring of ``s`` tokens) with the minimum hash is the first or the last one. Selection depends
only on the k-mer, so a passage has the same anchors at any position. About 2 in ``k - s + 1`` k-mers
are selected, and two texts that share a run of ``2k - s - 1`` tokens always share an anchor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    format_string,
    get,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetring.llm.columns import (
    index_range,
    evaluate_once,
    hash_elements,
    text_or_empty,
    window_hash,
    window_hashes,
)
from fleetring.llm.frames import restore_columns, stash_columns, with_struct_fields

# Words, split every 32 characters. From Thai to Hangul, where spaces are rare, each character is a token.
WORD_TOKEN_PATTERN = r"[^\s\u0E00-\uD7FF]{1,32}|\S"
CHAR_TOKEN_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    k: int = 5
    s: int = 2
    unit: str = WORD_TOKEN_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def of(self, text: Column) -> Column:
        """Fingerprint a non-null text as a struct of anchor ``positions`` (token offsets) and ``hashes``.

        A text too short to contain a syncmer gets a single anchor that covers the whole text.
        """

        def build_anchors(token_hashes: Column, starts: Column) -> Column:
            hashes = transform(
                starts, lambda start: window_hash(token_hashes, start, self.k)
            )
            return when(size(starts) > 0, _build_fingerprint(starts, hashes)).otherwise(
                _build_fingerprint(array(lit(0)), array(xxhash64(token_hashes)))
            )

        def fingerprint_tokens(token_hashes: Column) -> Column:
            return evaluate_once(
                evaluate_once(window_hashes(token_hashes, self.s), self._starts),
                lambda starts: build_anchors(token_hashes, starts),
            )

        return evaluate_once(
            hash_elements(regexp_extract_all(text, lit(self.unit), 0)),
            fingerprint_tokens,
        )

    def _starts(self, smer_hashes: Column) -> Column:
        """Return the start positions of the closed syncmers, given the s-mer hash at every position."""
        last_offset = self.k - self.s

        def is_closed(start: Column) -> Column:
            interior_min = array_min(
                array(
                    *(smer_hashes[start + offset] for offset in range(1, last_offset))
                )
            )
            return (
                least(smer_hashes[start], smer_hashes[start + last_offset])
                <= interior_min
                if last_offset > 1
                else lit(True)
            )

        return F.filter(index_range(size(smer_hashes) - last_offset), is_closed)

    def shared_passages(self, left: Column, right: Column) -> Column:
        """Return matching passages as structs of ``left_start``, ``right_start`` and ``length``, in tokens.

        Anchors that occur exactly once in each fingerprint are paired, and overlapping pairs with the
        same shift are merged into a passage. A text without a syncmer matches only an identical
        text, with length ``k``.
        """

        def merge_pairs(pairs: Column) -> Column:
            def is_boundary(pair: Column, neighbor: Column) -> Column:
                is_contiguous = (pair["shift"] == neighbor["shift"]) & (
                    F.abs(pair["start"] - neighbor["start"]) <= self.k
                )
                return ~coalesce(is_contiguous, lit(False))

            return zip_with(
                F.filter(pairs, lambda pair, i: is_boundary(pair, get(pairs, i - 1))),
                F.filter(pairs, lambda pair, i: is_boundary(pair, get(pairs, i + 1))),
                lambda first, last: struct(
                    first["start"].alias("left_start"),
                    (first["start"] + first["shift"]).alias("right_start"),
                    (last["start"] - first["start"] + self.k).alias("length"),
                ),
            )

        anchors = sort_array(
            concat(_tag_anchors_with_side(left, 0), _tag_anchors_with_side(right, 1))
        )
        return sort_array(
            evaluate_once(evaluate_once(anchors, _match_unique_anchors), merge_pairs)
        )


def _build_fingerprint(positions: Column, hashes: Column) -> Column:
    return struct(positions.alias("positions"), hashes.alias("hashes"))


def _tag_anchors_with_side(fingerprint: Column, side: int) -> Column:
    return zip_with(
        fingerprint["hashes"],
        fingerprint["positions"],
        lambda anchor, start: struct(
            anchor.alias("hash"), lit(side).alias("side"), start.alias("start")
        ),
    )


def _match_unique_anchors(anchors: Column) -> Column:
    def is_unique_match(i: Column) -> Column:
        def has_same_hash(offset: int) -> Column:
            return get(anchors, i + offset)["hash"].eqNullSafe(anchors[i]["hash"])

        return (
            has_same_hash(1)
            & (anchors[i]["side"] < anchors[i + 1]["side"])
            & ~has_same_hash(-1)
            & ~has_same_hash(2)
        )

    def build_pair(i: Column) -> Column:
        start = anchors[i]["start"]
        return struct(
            (anchors[i + 1]["start"] - start).alias("shift"), start.alias("start")
        )

    return sort_array(
        transform(F.filter(index_range(size(anchors) - 1), is_unique_match), build_pair)
    )


def _anchors_with_gaps(fingerprint: Column) -> Column:
    """Hash each anchor with its distance from the previous anchor and return the distinct hashes."""

    def hash_with_gaps(positions: Column) -> Column:
        return transform(
            fingerprint["hashes"],
            lambda anchor, i: xxhash64(anchor, positions[i] - get(positions, i - 1)),
        )

    return array_distinct(evaluate_once(fingerprint["positions"], hash_with_gaps))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprint columns, from 0 to 1.

    Two anchors match if they have the same hash and the same distance from the previous anchor, so
    a passage still matches after being moved.
    """

    def jaccard(anchor_sets: Column) -> Column:
        return evaluate_once(
            size(array_union(anchor_sets[0], anchor_sets[1])),
            lambda union_size: (
                size(anchor_sets[0]) + size(anchor_sets[1]) - union_size
            )
            / union_size,
        )

    return evaluate_once(
        array(_anchors_with_gaps(left), _anchors_with_gaps(right)), jaccard
    )


def digest(fingerprint: Column) -> Column:
    """Return a 32-character hex digest of a fingerprint column, for equality comparisons."""
    return format_string(
        "%016x%016x", xxhash64(lit(0), fingerprint), xxhash64(lit(1), fingerprint)
    )


def fingerprint_documents(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Add a ``fingerprint`` column computed from each document's full text, without a shuffle.

    Null text is treated as empty. The fingerprint depends only on the text, so identical texts and
    duplicate rows get the same fingerprint regardless of id. Empty input produces no rows.
    """
    df = stash_columns(docs, text=text_or_empty())
    return restore_columns(
        docs,
        with_struct_fields(df, struct(scheme.of(col("text")).alias("fingerprint"))),
        "fingerprint",
    )
