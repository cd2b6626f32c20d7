"""Structured Streaming versions of ingest, upsert, featurize, score and
running counts."""
