"""Structured Streaming ingestion and live views of the event log.

No watermarks are used, so duplicates and late events are detected however late they arrive.
State is kept in the table store rather than a per-key state store to avoid skew: all of a batch's
rows for a frequently updated ad would otherwise go to a single task.
"""
