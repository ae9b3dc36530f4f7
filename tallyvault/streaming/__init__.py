"""Structured Streaming jobs.

Changes can arrive days late and must never be dropped, so no watermark could safely evict Spark's built-in state.
These jobs persist their state in tables instead, read only the dates affected by a micro-batch, and write one
numbered part per batch, which makes retries idempotent.
"""
