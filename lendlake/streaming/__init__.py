"""Structured Streaming jobs that keep tables up to date between nightly runs.

Rows can arrive months late and duplicates months apart, and neither may affect the results. That
rules out watermarks, without which Spark's built-in deduplication would keep every key in the
state store forever. The jobs keep deduplication state in day-partitioned tables instead: each
micro-batch reads only the partitions it affects, so old partitions add no processing cost.
"""
