"""Structured Streaming jobs that incrementally update tables as new files arrive.

Corrections can arrive months late and must not be dropped, so watermarks cannot be used to evict
state. State is instead stored in date-partitioned tables, and each micro-batch reads only the
partitions it affects. Every step of a micro-batch is idempotent, so Spark can safely replay it
after a restart.
"""
