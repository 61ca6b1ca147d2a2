"""Structured Streaming jobs: ingest the event topic and monitor drift per micro-batch."""
