"""Sensor-fleet telemetry on Spark: ring buffer storage, typed metrics, status events and analytics."""

__version__ = "0.1.0"
