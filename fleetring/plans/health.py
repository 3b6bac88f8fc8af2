"""Plans that report on device health and data delivery."""

from pyspark.sql import DataFrame, SparkSession

from fleetring.operators import admission, delivery, diagnostics, senders, series
from fleetring.operators.decoding import FLAG_FIELDS
from fleetring.plans import inputs
from fleetring.sources.tables import read_table


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered devices that have stopped reporting."""
    rings = inputs.read_store_tables(spark, data_dir).rings
    admitted = admission.filter_admitted(inputs.load_validated_feed(spark, data_dir))
    return delivery.find_silent_devices(
        rings, admitted, read_table(spark, data_dir, "feed")
    )


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's daily readings with the number expected from its reporting interval."""
    rings = inputs.read_store_tables(spark, data_dir).rings
    return delivery.compute_daily_completeness(
        rings, admission.filter_admitted(inputs.load_validated_feed(spark, data_dir))
    )


def ring_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ring's lost readings and the drift of its timestamps from the actual times."""
    return delivery.compute_ring_fidelity(inputs.load_placed_readings(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate and out-of-order deliveries per device name."""
    return delivery.summarize_late_arrivals(read_table(spark, data_dir, "feed"))


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensors that each device reports, with their metrics."""
    log = inputs.load_reading_log(spark, data_dir)
    return log.per_device(
        lambda part: diagnostics.build_sensor_inventory(part.readings("sensors"))
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type that occurs in the payloads."""
    readings = inputs.load_reading_log(spark, data_dir).readings("datastring")
    return diagnostics.profile_payload_schema(readings)


def mask_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of the masks that each device used for each state."""
    return inputs.load_reading_log(spark, data_dir).over_flags(diagnostics.mask_history)


def unexplained_status_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status bits that devices set but no mask covers."""
    readings = inputs.load_reading_log(spark, data_dir).readings(*FLAG_FIELDS)
    return diagnostics.find_unmapped_status_bits(readings)


def device_boot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings by restart, with the clock rate of each session."""
    log = inputs.load_reading_log(spark, data_dir)
    return log.per_device(
        lambda part: diagnostics.build_boot_sessions(
            part.readings("sensors"), part.blocks
        )
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that keep reporting the same value."""
    log = inputs.load_reading_log(spark, data_dir)
    return log.per_device(
        lambda part: series.find_stuck_sensors(
            part.readings(*FLAG_FIELDS, "sensors"), part.blocks
        )
    )


def split_default_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the sender of each row among the collectors that share the default name."""
    feeds = (read_table(spark, data_dir, name) for name in ("feed", "default_feed"))
    return senders.assign_sender_ids(senders.extract_sender_fingerprints(*feeds))
