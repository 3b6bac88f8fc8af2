"""Streaming ingestion into the rings, and streaming cursor tracking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull
from pyspark.sql.streaming import StreamingQuery

from fleetring.jobs.ingest import LoadOptions, parse_feed_lines, stage_load
from fleetring.jobs.repeats import drop_previously_seen
from fleetring.operators import admission, placement
from fleetring.scale.blocks import Blocks
from fleetring.scale.scratch import materialize
from fleetring.schemas import FEED_SCHEMA, FEED_LINES_SCHEMA
from fleetring.sources.catalog import Catalog, Transaction
from fleetring.sources.landing import Landing, read_landing, read_text_landing
from fleetring.sources.store import RingStore
from fleetring.sources.tables import conform_to_schema
from fleetring.sources.text import number_lines
from fleetring.streaming.batches import start_micro_batch_query

LIVE_CURSORS_SCHEMA = "devid bigint, tick bigint, updatetime timestamp"
PLACEMENTS_SCHEMA = (
    "seq bigint, devid bigint, arrival_ts timestamp, is_late boolean, step bigint, tick bigint, "
    "rrid int"
)


def stream_ingest(
    landing: Landing | str, store: RingStore, checkpoint: str, **trigger: bool | str
) -> StreamingQuery:
    """Ingest feed files from a landing directory. A row older than its device's latest row is treated as late."""

    def stage_batch(txn: Transaction, batch: DataFrame) -> None:
        stage_load(
            txn, drop_previously_seen(txn, batch), LoadOptions(as_delivered=True)
        )

    feed = read_landing(store.spark, landing, FEED_SCHEMA)
    return start_micro_batch_query(feed, store, checkpoint, stage_batch, **trigger)


def stream_lines(
    landing: Landing | str,
    store: RingStore,
    checkpoint: str,
    as_text: bool = True,
    **trigger: bool | str
) -> StreamingQuery:
    """Ingest feed lines from a landing directory, such as the spool directory of ``collect_captures``.

    With ``as_text``, each line takes its file's modification time, and line ids continue from the
    previous batch. Otherwise the files are Parquet and already contain line ids and timestamps.
    """
    source = "text lines" if as_text else "lines"

    def stage_batch(txn: Transaction, batch: DataFrame) -> None:
        if as_text:
            lines = number_lines(batch, after=txn.marks.get(source, 0))
            txn.marks[source] = txn.marks.get(source, 0) + batch.count()
        else:
            lines = drop_previously_seen(txn, batch, "line_id")
        stage_load(txn, parse_feed_lines(lines), LoadOptions(source, as_delivered=True))

    spark = store.spark
    lines = (
        read_text_landing(spark, landing)
        if as_text
        else read_landing(spark, landing, FEED_LINES_SCHEMA)
    )
    return start_micro_batch_query(lines, store, checkpoint, stage_batch, **trigger)


def stream_cursors(
    landing: Landing | str,
    output: Catalog,
    checkpoint: str,
    rings: DataFrame,
    **trigger: bool | str
) -> StreamingQuery:
    """Append each valid row's slot assignment to ``placements``, starting from the stored cursors."""

    def stage_batch(txn: Transaction, batch: DataFrame) -> None:
        cursors = txn.base.read("live_cursors", LIVE_CURSORS_SCHEMA)
        blocks = Blocks.measure(batch, ["devname"], ["seq"])
        validated = admission.validate_feed(
            drop_previously_seen(txn, batch),
            rings.join(cursors, "devid", "left"),
            blocks,
        )
        valid_with_cursors = validated.filter(isnull("reason")).withColumns(
            {
                "cursor_tick": coalesce("tick", "cursor_tick"),
                "cursor_time": coalesce("updatetime", "cursor_time"),
            }
        )
        placements = materialize(
            placement.assign_slots(valid_with_cursors, ["seq"], blocks)
        )
        cursor_updates = placement.compute_cursor_moves(
            placements.filter("NOT overtaken")
        )
        txn.upsert("live_cursors", cursor_updates.select(*cursors.columns), ["devid"])
        txn.append(
            "placements",
            conform_to_schema(
                placements.withColumnRenamed("overtaken", "is_late"), PLACEMENTS_SCHEMA
            ),
        )

    feed = read_landing(output.spark, landing, FEED_SCHEMA)
    return start_micro_batch_query(feed, output, checkpoint, stage_batch, **trigger)
