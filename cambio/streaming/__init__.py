"""Structured Streaming jobs: cleaning, quarantine, running statistics and incremental loads."""
