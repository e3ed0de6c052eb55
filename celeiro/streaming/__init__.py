"""Streaming jobs that update tables as raw files land, with exactly-once semantics across restarts.

Late data is always accepted, so there are no watermarks. Unbounded state is stored in partitioned tables
rather than on executors. Each micro-batch rewrites only the affected partitions.
"""
