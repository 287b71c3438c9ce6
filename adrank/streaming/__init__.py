"""Structured Streaming versions of the daily tables, models and validation.

Every query reads an event log as a file stream, keeps its progress in a
checkpoint folder, and writes its results so that replaying a micro-batch
after a failure or restart gives the same table: stateful counts are
upserted by key, and per-batch outputs overwrite the partition of their
batch id.
"""
