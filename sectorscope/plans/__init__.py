"""Composed jobs: the model graph, builds, ingestion runs and the query catalogue."""
