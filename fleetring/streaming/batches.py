"""Exactly-once micro-batch commits to a catalog.

Most of these streams keep their state in tables rather than in Spark's keyed state, which would
send all the rows of a skewed device to one task. Each batch runs the same skew-resistant operators
as the batch jobs, and commits its results, state and batch id atomically.
"""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetring.scale.scratch import materialize, scratch_scope
from fleetring.sources.catalog import Catalog, ConcurrentCommitError, Transaction


def start_micro_batch_query(
    stream: DataFrame,
    catalog: Catalog,
    checkpoint: str,
    stage_batch: Callable[[Transaction, DataFrame], None],
    *,
    stateful: bool = False,
    **trigger: bool | str,
) -> StreamingQuery:
    """Start a query that calls ``stage_batch`` to add each new micro-batch to a transaction.

    Commits are idempotent: a batch replayed after its commit is skipped, so the query can safely
    stop or fail at any point. Empty batches are skipped and the rest are materialized to a scratch
    table, so each scan gets column pruning and bounded split sizes. If the stream is ``stateful``,
    ``stage_batch`` must instead read its batch exactly once. ``trigger`` options, such as
    ``availableNow=True``, are forwarded to ``DataStreamWriter.trigger``.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_key = f"stream:{query_id}"
        while batch_id > (txn := catalog.begin()).marks.get(progress_key, -1):
            # Retry the batch if a concurrent job, such as a device registration, commits first.
            with suppress(ConcurrentCommitError), scratch_scope():
                stage_batch(txn, batch)
                txn.marks[progress_key] = batch_id
                txn.commit()
                return
        # Upstream stateful operators only complete a replayed batch if its output is consumed.
        batch.write.format("noop").mode("append").save()

    def materialize_and_commit(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            materialized = materialize(batch)
            if not materialized.isEmpty():
                commit_batch(materialized, batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(**trigger) if trigger else writer
    return writer.foreachBatch(
        commit_batch if stateful else materialize_and_commit
    ).start()


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available input, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
