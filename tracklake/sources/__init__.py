"""Readers and writers: table scans, feed pages, request and mutation logs, snapshots."""
