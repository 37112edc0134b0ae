"""Structured Streaming ingestion and incremental silver/report maintenance."""
