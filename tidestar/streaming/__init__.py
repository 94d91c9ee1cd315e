"""Structured Streaming jobs that apply change feeds to tables.

Late-arriving changes must never be dropped, so an event-time watermark could never evict state. The
jobs therefore keep their state in partitioned tables instead of Spark's state store. Batch writes
are idempotent, so replaying a batch after a restart has no effect.
"""
