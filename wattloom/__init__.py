"""Spark jobs for sensor telemetry, electricity flows and grid time series."""

__version__ = "0.2.0"
