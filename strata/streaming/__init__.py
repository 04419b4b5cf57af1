"""Structured Streaming: daily files feeding the batch merge, and sessions of user events."""

from strata.streaming.ingest import (
    daily_file_stream,
    daily_revenue,
    ingest_daily_files,
    rejection_monitor,
)

__all__ = ["daily_file_stream", "daily_revenue", "ingest_daily_files", "rejection_monitor"]
