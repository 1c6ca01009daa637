"""Structured Streaming refreshes of the served tables.

Each refresh reads a landing folder of Parquet files as a stream and applies
every micro-batch in ``foreachBatch``: progress is durable through the
stream checkpoint, and every write is idempotent per batch id, so a restart
or a replayed batch never loses or repeats work.
"""
