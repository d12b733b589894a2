"""Structured Streaming upserts of curated tables."""
