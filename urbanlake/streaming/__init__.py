"""Structured Streaming: topic sources, enrichment, windowed views and lake landing."""
