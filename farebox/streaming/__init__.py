"""Structured Streaming versions of the pipeline: cleaning, dedupe and live aggregates."""
