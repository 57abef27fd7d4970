"""Structured Streaming ingest of the archive store."""

from tidemark.streaming.archive_stream import PanelStream

__all__ = ["PanelStream"]
