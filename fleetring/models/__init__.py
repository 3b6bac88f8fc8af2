"""Model training and scoring for fleet telemetry."""
