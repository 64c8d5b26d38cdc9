"""Structured Streaming jobs: mention ingest, topic budgets and daily stats."""
