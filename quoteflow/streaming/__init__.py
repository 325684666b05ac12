"""Structured Streaming jobs: ingest, pricing, stock allocation, order processing, per-minute counts."""
