"""Pack token pieces into training sequences using best-fit vector bin packing.

Each piece consumes its tokens, one document slot, and an attention cost of its length squared.
Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has
at most one entry per token of capacity. This gives a single global best-fit-decreasing packing at
any corpus size. Each piece is then assigned a position by its rank among pieces of the same length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from fleetring.llm import batches
from fleetring.llm.columns import text_or_empty
from fleetring.llm.frames import restore_columns, stash_columns, share, stored
from fleetring.llm.vocabulary import Vocabulary

SLICE_BYTES = 4 << 20
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class BestFitConfig:
    """Sequence capacities and the scoring rule used to choose among the sequences a piece fits in.

    ``attention`` limits the sum of squared piece lengths and defaults to the cost of one full-length
    piece. Demands and residuals are normalized by capacity, and ``weights`` applies to tokens,
    documents and attention, in that order. The ``norm`` rule minimizes the residual norm after
    placement, and ``dot`` minimizes the dot product of residual and demand. Ties go to the sequence
    opened first.
    """

    tokens: int = 2048
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: Literal["dot", "norm"] = "dot"

    def __post_init__(self):
        if (
            self.capacity.min() < 1
            or min(self.weights) < 0
            or self.rule not in ("dot", "norm")
        ):
            raise ValueError(
                "capacities must be positive, weights not negative, and the rule dot or norm"
            )

    @property
    def capacity(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, int(np.sqrt(self.capacity[2])))

    def slack(self, residuals: np.ndarray, demand: np.ndarray) -> np.ndarray:
        remaining = (residuals - demand) / self.capacity
        return (
            remaining
            * (demand / self.capacity if self.rule == "dot" else remaining)
            * self.weights
        ).sum(axis=1)


class Placement(NamedTuple):
    """Round-robin assignment of ``n_pieces`` of one length, from ``first_rank`` on, to a run of equally filled sequences."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    n_sequences: int
    first_offset: int


def plan_placements(
    histogram: Mapping[int, int], config: BestFitConfig
) -> list[Placement]:
    """Plan a best-fit-decreasing packing, processing runs of identically filled sequences in bulk.

    The best sequence for a piece remains the best for the next piece of that length while it has
    capacity, so the result matches placing the pieces one at a time. Each length adds at most two runs.
    """
    # Each row is a run: first sequence id, sequence count, residual capacities. Run 0 is the pool of empty sequences.
    runs = np.array([[0, sum(histogram.values()) + 1, *config.capacity]])
    placements = []
    for length in sorted(histogram, reverse=True):
        demand = np.array([length, 1, length * length])
        rank = 0
        while (n_unplaced := histogram[length] - rank) > 0:
            feasible_runs = 1 + np.flatnonzero((runs[1:, 2:] >= demand).all(axis=1))
            best_run = 0
            if len(feasible_runs):
                slack = config.slack(runs[feasible_runs, 2:], demand)
                tied_runs = feasible_runs[slack == slack.min()]
                best_run = tied_runs[runs[tied_runs, 0].argmin()]
            first_id, n_available, *residual = runs[best_run].tolist()
            per_sequence = min(int((residual // demand).min()), n_unplaced)
            n_used = min(n_available, n_unplaced // per_sequence)
            placements.append(
                Placement(
                    length,
                    rank,
                    per_sequence * n_used,
                    first_id,
                    n_used,
                    config.tokens - residual[0],
                )
            )
            rank += per_sequence * n_used
            updated_run = [first_id, n_used, *(residual - per_sequence * demand)]
            if n_used == n_available:
                runs[best_run] = updated_run
            else:
                runs[best_run, :2] += (n_used, -n_used)
                runs = np.vstack([runs, updated_run])
    return placements


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only documents that exceed ``max_tokens``.

    The output follows ``PIECE_SCHEMA``. ``start`` is the piece's token offset within its document,
    and ``ids`` holds little-endian 32-bit token ids.
    """
    vocabulary = share(docs.sparkSession, Vocabulary(tokenizer_file))

    def tokenize_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(batch_iter, "text", SLICE_BYTES):
            ids, offsets = vocabulary.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = batches.lengths_to_offsets(-(-doc_lengths // max_tokens))
            doc_indices = batches.offsets_to_parent_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": piece_lengths,
                    "ids": batches.to_binary_array(
                        ids, batches.lengths_to_offsets(piece_lengths)
                    ),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, config: BestFitConfig = BestFitConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns. Every ``length`` must be from 1 to ``config.longest_piece``."""
    spark = pieces.sparkSession
    # Materialize so each row's partition id and row id stay stable even if an executor is lost later.
    id_cols = {"lane": spark_partition_id(), "serial": monotonically_increasing_id()}
    stashed_df = stored(
        stash_columns(pieces, length=col("length").cast("long"), **id_cols)
    )
    valid_length = when(col("length").between(1, config.longest_piece), col("length"))
    histogram = dict(stashed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {config.longest_piece}"
        )

    # Rank in two stages to avoid skew on common lengths: a window sees only one task's rows, or one row per task.
    partition_counts = stashed_df.groupBy("length", "lane").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    ranked_df = stashed_df.join(
        partition_counts.select("length", "lane", rank_offset.alias("before")),
        ["length", "lane"],
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("serial")) - 1
    )
    ranked_df = ranked_df.withColumn("rank", col("before") + local_rank)

    # The plan's size depends only on the capacities: one row per run and distinct length in that run.
    placements = np.array(plan_placements(histogram, config), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan_df = spark.createDataFrame(
        pa.table(dict(zip(Placement._fields, placements.T)))
    )
    rel_rank = col("rank") - col("first_rank")
    packed_df = ranked_df.join(broadcast(plan_df), "length").filter(
        (rel_rank >= 0) & (rel_rank < col("n_pieces"))
    )
    packed_df = packed_df.withColumns(
        {
            "sequence_id": col("first_sequence") + rel_rank % col("n_sequences"),
            "offset": col("first_offset")
            + call_function("div", rel_rank, col("n_sequences")) * col("length"),
        }
    )
    return restore_columns(pieces, packed_df, "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: BestFitConfig = BestFitConfig(),
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning ``PIECE_SCHEMA`` rows with a ``sequence_id`` and an ``offset`` within it.

    Both are zero-based with no gaps. A null or empty text yields one piece containing only ``end_id``.
    Every row is packed, so duplicate rows and null ids are preserved. Other columns are dropped, and
    empty input returns no rows.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, config.longest_piece, end_id), config
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets`` in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
