"""Incremental ingest of purchase lines and per-household upsert with Structured Streaming."""
