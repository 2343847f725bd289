"""Structured Streaming jobs: delivery ingest, per-file checks on arrival, and
monthly visit counts maintained while visits stream in."""
