"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, because an outcome may arrive months late and must still update its month's results. State
is kept in Spark's state store, and replaying a micro-batch after a restart is idempotent.
"""
