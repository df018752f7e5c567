"""Structured Streaming ingest and running aggregates over the raw event stream."""
