"""Hashtag trends over raw social posts."""
