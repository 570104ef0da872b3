"""Structured Streaming jobs: snapshot ingestion as files land, and the request rate limit."""
