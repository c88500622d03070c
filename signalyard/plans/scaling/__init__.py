"""Autoscaling decisions based on metric conditions."""
