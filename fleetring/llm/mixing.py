"""Mix sources to target weights, using water-filling with a cap on epochs per source."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetring.llm.columns import index_range, text_or_empty, split_on_whitespace
from fleetring.llm.frames import (
    broadcast_if_small,
    restore_columns,
    stash_columns,
    stored,
    materialize_result,
)
from fleetring.scale.numbering import add_row_numbers

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name. The key None matches the null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default_weight)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered_df = add_row_numbers(sources, [col("source").asc_nulls_last()], "turn")
        weight = lit([float(weight) for weight in weights])[
            (col("turn") - 1) % len(weights)
        ]
        return numbered_df.withColumn("weight", weight).drop("turn")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` columns. Sizes are in words.

    A budget of ``total_share`` times the corpus size is allocated to the sources by weight. Each
    source is capped at ``max_epochs`` times its own size, and the excess is redistributed by weight.
    Every document gets one copy per full epoch of its source. For the remaining fractional epoch,
    documents are sampled in a seeded order until the total is closest to the target, so a source
    misses its target by at most half a document.

    The null source is treated like any other. A source with no words or no positive weight has
    target 0 and no copies. Null and empty texts have size 0. Rows with the same id, text and source
    are sampled together as one document. Empty input returns no rows. The result doesn't depend on
    how the input is partitioned.
    """
    if total_share < 0 or max_epochs <= 0:
        raise ValueError(
            "total_share can't be negative, and max_epochs must be positive"
        )
    sample_key = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 11
    ) / float(1 << 53)
    word_count = size(split_on_whitespace(text_or_empty())).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    stashed_df = stash_columns(
        docs,
        origin=struct(col("source").alias("source")),
        size=word_count,
        draw=sample_key,
    )

    def compute_quotas() -> DataFrame:
        doc_stats = stored(stashed_df.select("origin", "size", "draw"))
        sources = doc_stats.groupBy("origin").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_docs")
        )
        sources = stored(weight_fn(sources.withColumn("source", col("origin.source"))))
        targets = stored(
            _split_epochs(allocate_capped_targets(sources, total_share, max_epochs))
        )
        quotas = targets.join(
            _find_sampling_cutoffs(doc_stats, targets), "origin", "left"
        )
        return quotas.select("origin", "source_size", "target", "epochs", "last_draw")

    plan_df = stashed_df.join(
        _broadcast_sources_if_small(
            materialize_result(docs.sparkSession, compute_quotas)
        ),
        "origin",
    )
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    plan_df = plan_df.withColumn("copies", col("epochs") + extra_copy)
    plan_df = plan_df.withColumn("taken", col("copies") * col("size"))
    return restore_columns(
        docs, plan_df, "size", "source_size", "target", "copies", "taken"
    )


def mix_sources(
    docs: DataFrame, weight_fn: WeightFunction, **options: float
) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged as many times as ``plan_mix`` specifies."""
    stashed_df = stash_columns(
        docs, doc_id=col("doc_id"), text=col("text"), source=col("source")
    )
    plan_df = plan_mix(stashed_df, weight_fn, **options)
    return restore_columns(
        docs, plan_df.withColumn("copy", explode(index_range(col("copies"))))
    )


def allocate_capped_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a materialized DataFrame with ``source_size`` and ``weight``, using water-filling.

    Each iteration clamps the sources that have reached their cap, then raises the level to distribute
    the remaining budget among the others. It stops when an iteration clamps no additional sources.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level, prev_n_clamped = 0.0, -1
    while True:
        is_clamped = cap <= weight * level
        n_clamped, total_words, clamped_words, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum("source_size"),
            F.sum(when(is_clamped, col("source_size")).otherwise(0)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if n_clamped <= prev_n_clamped or not unclamped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(
            level,
            (total_words * total_share - clamped_words * max_epochs) / unclamped_weight,
        )
        prev_n_clamped = n_clamped


def _split_epochs(targets: DataFrame) -> DataFrame:
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    return targets.withColumns(
        {"epochs": epochs, "wanted": col("target") - epochs * col("source_size")}
    )


def _broadcast_sources_if_small(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, octet_length(concat_ws("", "origin.source")) + 96)


def _preceding_word_count(window: Window) -> Column:
    return F.sum("size").over(window) - col("size")


def _find_sampling_cutoffs(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest sampling key (``draw``) included in each source's fractional epoch.

    A source with n documents is aggregated into sqrt(n) buckets by sampling key, and only the bucket
    containing the cutoff is scanned per document. This limits window partitions to about sqrt(n) rows.
    """
    budgets = _broadcast_sources_if_small(
        targets.filter(col("wanted") > 0).select("origin", "n_docs", "wanted")
    )
    bucketed_df = doc_stats.join(budgets, "origin").withColumn(
        "slice", floor(col("draw") * sqrt("n_docs"))
    )
    buckets = bucketed_df.groupBy("origin", "wanted", "slice").agg(
        F.sum("size").alias("size"), F.max("draw").alias("draw")
    )
    remaining_budget = col("wanted") - _preceding_word_count(
        Window.partitionBy("origin").orderBy("slice")
    )
    buckets = stored(
        buckets.withColumn("room", remaining_budget).filter(col("room") > 0)
    )

    fits_budget = col("size") <= col("room")
    cutoff_buckets = _broadcast_sources_if_small(
        buckets.filter(~fits_budget).select("origin", "slice", "room")
    )
    cutoff_docs = bucketed_df.join(cutoff_buckets, ["origin", "slice"]).groupBy(
        "origin", "room", "draw"
    )
    cutoff_docs = cutoff_docs.agg(F.sum("size").alias("size"))
    midpoint = (
        _preceding_word_count(Window.partitionBy("origin").orderBy("draw"))
        + col("size") / 2
    )
    included_docs = cutoff_docs.withColumn("middle", midpoint).filter(
        col("middle") <= col("room")
    )
    sampled_keys = (
        buckets.filter(fits_budget)
        .select("origin", "draw")
        .union(included_docs.select("origin", "draw"))
    )
    return sampled_keys.groupBy("origin").agg(F.max("draw").alias("last_draw"))
