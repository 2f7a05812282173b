"""Structured Streaming versions of the ingest, silver, audit and mart jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Sinks are either Spark's file sink (exactly once
through its commit log) or foreachBatch writes that overwrite their own
partition, so a replayed batch replaces rather than duplicates its output.
"""
