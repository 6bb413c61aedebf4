"""Structured Streaming jobs (micro-batches committed idempotently per batch)."""
