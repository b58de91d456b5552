"""Structured Streaming jobs that resume from a checkpoint, process all available data and stop.

Corrections can arrive months late and must still be applied, so no watermark could safely evict
state. State is therefore kept in the workspace's partitioned tables instead of Spark's state
store, and each micro-batch is applied idempotently.
"""
