"""Pre-load steps: framing captures into records, staging feed lines and validating payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5, when

from fleetring.jobs.repeats import fingerprint, origin
from fleetring.operators import admission, framing
from fleetring.scale.scratch import materialize
from fleetring.sources import text
from fleetring.sources.catalog import Catalog

STAGED_COLUMNS = ["line_id", "arrival_ts", "datastring", "devname", "devid"]
STAGED_LINES_SCHEMA = "line_id bigint, arrival_ts timestamp, datastring string, devname string, devid bigint"
SPOOL_TABLE = "feed_lines"
LINE_COLUMNS = ["line_id", "landed_ts", "raw_line"]


def collect_captures(captures: DataFrame, output: Catalog) -> DataFrame:
    """Write valid records as feed lines and quarantine the rest. Returns all records.

    Each batch's lines are published atomically to a new subdirectory of ``get_spool_path(output)``.
    Rerunning with the same captures is a no-op.
    """
    captures = captures.withColumn(
        "origin", origin(captures, "capture_id", "received_ts", "raw_text")
    )
    records_df = framing.tag_device(framing.frame_records(captures))
    is_valid = col("outcome") == "ok"
    txn = output.begin()
    batch_dir = f"{SPOOL_TABLE}/{captures.agg(md5(fingerprint(captures))).first()[0]}"
    if txn.claim(batch_dir):
        # A previous run may have spooled the lines and then failed before committing.
        if not output.folder.exists(batch_dir):
            temp_dir = txn.new_folder("_drafts")
            text.write_feed(records_df.filter(is_valid), txn.base.path_of(temp_dir))
            output.folder.make(SPOOL_TABLE)
            output.folder.rename(temp_dir, batch_dir)
        rejected_df = records_df.filter(~is_valid).drop("file")
        txn.upsert(
            "refused_records", rejected_df, ["origin", "capture_id", "record_no"]
        ).commit()
    return records_df.withColumn("feed_line", when(is_valid, framing.feed_line()))


def get_spool_path(output: Catalog) -> str:
    """Return the directory where ``collect_captures`` writes text files for ``load_lines`` or ``stream_lines``."""
    return f"{output.folder.path}/{SPOOL_TABLE}"


def stage_lines(
    lines: DataFrame | str, devices: DataFrame, staging: Catalog
) -> DataFrame:
    """Overwrite ``staged_lines``, upsert rejected lines into ``refused_lines``, and return every line's outcome.

    ``lines`` is a DataFrame of feed lines or a directory of text files. Invalid lines never fail the load.
    """
    if isinstance(lines, str):
        lines = text.read_feed(staging.spark, lines)
    is_staged = col("outcome") == "staged"
    rejected_text = when(~is_staged, col("raw_line"))
    validated_df = materialize(
        admission.validate_lines(lines, devices).withColumn("raw_line", rejected_text)
    )
    txn = staging.begin().declare("staged_lines", STAGED_LINES_SCHEMA)
    txn.append("staged_lines", validated_df.filter(is_staged).select(*STAGED_COLUMNS))
    rejected_df = validated_df.filter(~is_staged).select(*LINE_COLUMNS, "outcome")
    txn.upsert("refused_lines", rejected_df, LINE_COLUMNS).commit()
    return validated_df.select(*STAGED_COLUMNS, "outcome")


def screen_payloads(feed: DataFrame, output: Catalog) -> DataFrame:
    """Deduplicate, validate and normalize feed rows. Invalid rows are upserted unmodified into ``refused_payloads``."""
    is_valid = col("verdict") == "valid"
    validated_df = admission.validate_payloads(admission.deduplicate_feed(feed))
    result_df = materialize(
        validated_df.withColumn("datastring", when(~is_valid, col("datastring")))
    )
    rejected_df = result_df.filter(~is_valid).select(*feed.columns, "verdict")
    output.begin().upsert(
        "refused_payloads", rejected_df, admission.delivery_key(feed)
    ).commit()
    return result_df.drop("datastring")
