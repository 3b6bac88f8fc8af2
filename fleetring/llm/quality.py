"""Quality rules based on word and repetition counts, and a likelihood ratio against trusted text."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    explode,
    get,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from fleetring.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    total,
    hash_elements,
    text_or_empty,
    window_hashes,
    split_on_whitespace,
)
from fleetring.llm.frames import (
    broadcast_if_small,
    restore_columns,
    stash_columns,
    stored,
    with_struct_fields,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Store log ratios as integer thousandths of a nat, so scores don't depend on summation order.
UNITS_PER_NAT = 1000
NGRAM_COLUMNS = ("single", "pair", "ending")
JOIN_KEY = ["row_hash", "text_hash"]
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Model holding log P(bucket | trusted) - log P(bucket | raw) for each n-gram hash bucket."""

    log_ratios: list[int]

    def scores(self, texts: DataFrame) -> DataFrame:
        """Return each text's mean n-gram log ratio in nats, as ``score`` keyed by ``JOIN_KEY``.

        Texts without n-grams produce no row.
        """
        # Avoid a literal: it would be inlined in every query plan description, which Spark keeps in memory.
        model_table = pa.table(
            {"log_ratios": pa.array([self.log_ratios], pa.list_(pa.int32()))}
        )
        ratios = texts.sparkSession.createDataFrame(model_table).scalar()
        ratio_sum = F.sum(
            ratios[col("single")] + ratios[col("pair")] + ratios[col("ending")]
        )
        ngrams = _hash_ngrams(texts.select(*JOIN_KEY, "text"), len(self.log_ratios))
        return ngrams.groupBy(*JOIN_KEY).agg(
            (ratio_sum / (UNITS_PER_NAT * len(NGRAM_COLUMNS) * F.count("*"))).alias(
                "score"
            )
        )


def _hash_ngrams(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Return one row per word, with hash buckets for its unigram, bigram and three-character suffix.

    The buckets are added as ``NGRAM_COLUMNS``. Suffixes detect markup regardless of language.
    Words are exploded into rows because Spark generates code for row expressions but interprets
    array lambdas. The rows are aggregated map-side and never shuffled.
    """
    with_words = with_struct_fields(
        texts, struct(split_on_whitespace(col("text")).alias("words"))
    )
    hashes = (
        F.hash("word"),
        F.hash("word", lit(1), get("words", col("at") + 1)),
        F.hash(lit(2), substring("word", -3, 3)),
    )
    buckets = {
        name: pmod(hash_col, lit(n_buckets))
        for name, hash_col in zip(NGRAM_COLUMNS, hashes)
    }
    return with_words.select("*", posexplode("words").alias("at", "word")).withColumns(
        buckets
    )


def _count_ngram_buckets(docs: DataFrame, n_buckets: int) -> dict[int, int]:
    buckets = _hash_ngrams(
        docs.select(text_or_empty().alias("text")), n_buckets
    ).select(explode(array(*NGRAM_COLUMNS)))
    counts = buckets.groupBy("col").count().toArrow()
    return dict(zip(counts["col"].to_pylist(), counts["count"].to_pylist()))


def fit_likelihood_ratio(
    raw: DataFrame, trusted: DataFrame, n_buckets: int = 1 << 16, prior: float = 10.0
) -> LikelihoodRatio:
    """Fit the model from the hashed n-gram counts of all texts in both DataFrames.

    At most ``n_buckets`` counts per DataFrame are collected to the driver.

    The trusted multinomial is smoothed towards the raw one: ``prior`` is added both to a bucket's
    trusted count and to its expected count under the raw corpus. Rare buckets therefore have
    little effect. If either DataFrame has no text, every log ratio is 0.
    """
    raw_counts = _count_ngram_buckets(raw, n_buckets)
    trusted_counts = _count_ngram_buckets(trusted, n_buckets)
    if not raw_counts:
        return LikelihoodRatio([0] * n_buckets)
    scale = sum(trusted_counts.values()) / sum(raw_counts.values())
    ratios = (
        (trusted_counts.get(bucket, 0) + prior)
        / (raw_counts.get(bucket, 0) * scale + prior)
        for bucket in range(n_buckets)
    )
    return LikelihoodRatio([round(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios])


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting by hash to make duplicates adjacent."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return total(
            transform(starts, lambda start, i: least(start - get(starts, i - 1), width))
        )

    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
    )
    count = evaluate_once(
        evaluate_once(sort_array(indexed_windows), find_repeated_starts),
        count_covered_words,
    )
    return when(_count_duplicates(windows) > 0, count).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTIC_COLUMNS`` for a non-null text.

    The fields count words, code points in words, symbols, lines that contain a word and duplicate
    an earlier line, and words inside any five-word window that occurs more than once.
    """

    def compute_statistics(words: Column) -> Column:
        counts = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            evaluate_once(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            ),
            evaluate_once(
                evaluate_once(
                    hash_elements(words),
                    lambda hashes: window_hashes(hashes, REPEAT_WINDOW),
                ),
                _count_repeated_words,
            ),
        )
        return struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(STATISTIC_COLUMNS, counts)
            )
        )

    return evaluate_once(split_on_whitespace(text), compute_statistics)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails the base rules if it has too few words or too high a percentage of repeated words.
    Otherwise, it is kept if its score is at least ``min_score``.
    """

    min_score: float = -0.25
    min_words: int = 10
    max_repeat_percent: int = 20


def _with_join_key(docs: DataFrame) -> DataFrame:
    # Include doc_id in the join key to avoid skew when many documents have the same text.
    return stash_columns(
        docs,
        text=text_or_empty(),
        row_hash=xxhash64("doc_id", "text"),
        text_hash=F.hash("text"),
    )


def _apply_quality_rules(
    texts: DataFrame, model: LikelihoodRatio, rules: QualityRules
) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    with_stats = with_struct_fields(texts, text_statistics(col("text")))
    scored = with_stats.join(model.scores(texts), JOIN_KEY, "left").fillna(
        {"score": 0.0}
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("score") >= rules.min_score),
        }
    )


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS``, ``base_failed``, ``kept`` and ``score``, computed on the full text.

    Null text is treated as empty: its counts and score are 0, and it fails the rules. Results
    depend only on the text, so duplicate rows and null ids need no special handling. Empty input
    returns no rows.
    """
    return restore_columns(
        docs,
        _apply_quality_rules(_with_join_key(docs), model, rules),
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "score"
    )


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, unchanged.

    Texts are shuffled only if there are too many rejected keys to broadcast.
    """
    texts = _with_join_key(docs)
    rejected_keys = broadcast_if_small(
        stored(
            _apply_quality_rules(texts, model, rules)
            .filter("NOT kept")
            .select(*JOIN_KEY)
        ),
        32,
    )
    return restore_columns(docs, texts.join(rejected_keys, JOIN_KEY, "left_anti"))
