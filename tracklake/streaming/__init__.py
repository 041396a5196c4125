"""Structured Streaming jobs that keep the catalog, playlists and play counts current."""
