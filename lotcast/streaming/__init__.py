"""Streaming jobs that incrementally update a table from a feed.

Late data is always accepted, so there are no watermarks. Each table has a single writer, and batch writes are
idempotent. Combined with Spark's checkpointing of source offsets and any keyed state, this gives every job
exactly-once semantics across restarts.

By default, a job processes the available data and returns its table. With ``every``, it keeps running at that interval.
"""
