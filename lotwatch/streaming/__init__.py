"""Structured Streaming jobs that keep a store up to date.

Each job is a ``StreamJob``: a micro-batch commits the job's output, state and batch id atomically.
Spark's state store is used where a watermark bounds the state and there are no hot keys.
Per-item state is kept in tables, so that many tasks can process one item's rows in parallel.
"""
