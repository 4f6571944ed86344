"""Structured Streaming jobs over a landing folder of Parquet files.

Each job reads new files with the file source (progress kept in a checkpoint folder),
transforms them with the batch operators and writes through ``foreachBatch`` into
tables whose writes are keyed by the micro-batch id, so a batch replayed after a
restart replaces its own output instead of adding to it.
"""
