"""Structured Streaming jobs that incrementally update warehouse tables.

Arbitrarily late events are accepted, so no watermark could evict operator state and it would grow
without bound. These jobs therefore use no stateful operators. They persist state in partitioned
tables, and each micro-batch reads only the date partitions it affects.

Spark retries an interrupted micro-batch with the same rows and batch ID. All writes here are
idempotent, which gives exactly-once results across restarts.
"""
