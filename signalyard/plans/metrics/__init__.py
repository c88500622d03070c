"""Labelled metric series: naming, relabelling, series arithmetic and dashboard panels."""
