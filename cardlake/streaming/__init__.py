"""Structured Streaming forms of the exports and the balance keeping.

Every query runs from a checkpoint, so a stopped query restarts where it left
off without losing or repeating rows. File sinks use Spark's exactly-once
file sink; sinks written from ``foreachBatch`` overwrite their own
``batch_id`` partition, so a micro-batch replayed after a failure rewrites
the same rows instead of adding them again.
"""
