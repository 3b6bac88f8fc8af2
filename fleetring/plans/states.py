"""Plans that derive status flags and events from the full reading log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetring.operators import events, panels, sketches
from fleetring.operators.decoding import FLAG_FIELDS
from fleetring.plans import inputs
from fleetring.sources.tables import read_table


def decode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode status words into one row per reading and named state, with an active flag."""
    return inputs.load_reading_log(spark, data_dir).flags()


def status_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rising and falling edges at which states switch on or off."""
    return inputs.load_reading_log(spark, data_dir).edges()


def pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each rising edge with the next falling edge into an event, using actual arrival times."""
    return inputs.load_reading_log(spark, data_dir).bounded_events()


def panel_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events shown as annotations on each dashboard panel."""
    requests = read_table(spark, data_dir, "panel_requests")
    return inputs.load_reading_log(spark, data_dir).over_events(
        partial(panels.panel_annotations, requests)
    )


def current_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per device and state, and the time that value took effect."""
    return inputs.load_reading_log(spark, data_dir).over_flags(events.current_states)


def state_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event frequency and duration per device and state."""
    return events.compute_state_reliability(
        inputs.load_reading_log(spark, data_dir).events()
    )


def state_daily_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each device spent in each state per day."""
    log = inputs.load_reading_log(spark, data_dir)
    return log.per_device(
        lambda subset: events.state_daily_duration(
            subset.bounded_events(), subset.blocks
        )
    )


def device_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's overlapping events into incidents."""
    return inputs.load_reading_log(spark, data_dir).over_events(events.device_incidents)


def concurrent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices in each state over time."""
    return events.count_concurrent_events(
        inputs.load_reading_log(spark, data_dir).events()
    )


def flapping_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a state repeatedly switches on and off."""
    return inputs.load_reading_log(spark, data_dir).over_events(events.flapping_states)


def metrics_during_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each metric during each event."""
    log = inputs.load_reading_log(spark, data_dir).pin(*FLAG_FIELDS, "sensors")
    return log.per_device(
        lambda subset: events.metrics_during_events(
            subset.events(), subset.readings("sensors"), subset.blocks
        )
    )


def fault_free_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means, excluding values measured during or just after faults and warm-ups."""
    log = inputs.load_reading_log(spark, data_dir).pin(*FLAG_FIELDS, "sensors")
    return log.per_device(
        lambda subset: events.fault_free_means(
            subset.readings("sensors"), subset.events(), subset.blocks
        )
    )


def state_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one state follows another within an hour."""
    return events.count_state_follow_ups(
        inputs.load_reading_log(spark, data_dir).events()
    )


def approx_active_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save hourly sketches of the devices in each state and use them to estimate distinct counts."""
    hourly_sketches = sketches.build_hourly_device_sketches(
        decode_flags(spark, data_dir)
    )
    return sketches.approx_active_devices(
        inputs.output(spark, out_dir).save("device_sketches", hourly_sketches)
    )


def frequent_status_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent devices and status words among faulty readings."""
    readings = inputs.load_reading_log(spark, data_dir).readings(*FLAG_FIELDS)
    return sketches.find_frequent_status_words(readings)
