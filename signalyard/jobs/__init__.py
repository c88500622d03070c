"""Batch jobs that maintain stored tables. Each is safe to rerun."""
