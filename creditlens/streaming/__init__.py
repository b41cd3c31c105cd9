"""Continuous jobs on Structured Streaming: order-line ingestion and a daily finished view."""
