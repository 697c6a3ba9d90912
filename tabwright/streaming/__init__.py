"""Structured Streaming forms of the continuous jobs (ingest, reports, counters, audit log)."""
