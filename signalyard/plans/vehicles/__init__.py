"""Vehicle positions: tracks, map tiles, clusters and stop visits."""
