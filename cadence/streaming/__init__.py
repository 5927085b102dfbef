"""Structured Streaming versions of ingestion, cleaning, targets, sequences and scoring."""
