"""Incremental ingest as Structured Streaming jobs with file sinks and checkpoints."""
