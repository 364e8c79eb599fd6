"""Structured Streaming jobs: continuous ingest, scoring, label upserts and monitoring."""
