"""Structured Streaming jobs with checkpoints, for topics and crawl responses."""
