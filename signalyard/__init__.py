"""Spark jobs for operational event data: posts, logs, metrics, vehicle positions and traces."""

__version__ = "0.1.0"
