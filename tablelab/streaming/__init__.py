"""Structured Streaming jobs.

Each job runs a streaming query whose progress is kept in a checkpoint
folder, so a stopped query restarts where it left off. Sinks are written per
micro-batch in an idempotent way: replaying a batch after a failure rewrites
the same output instead of adding to it.
"""
