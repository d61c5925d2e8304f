"""Structured Streaming jobs: landing, previews, dedup, windows and upserts."""
