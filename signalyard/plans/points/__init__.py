"""Graphite-style series: time slots, rollups, retention tiers and request sums."""
