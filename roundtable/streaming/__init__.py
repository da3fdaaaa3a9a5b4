"""Structured Streaming jobs: call-log ingestion, profile provisioning, progress and scores."""
