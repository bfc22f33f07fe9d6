"""Structured Streaming versions of the ingestion jobs.

Every job reads files as they land, keeps its progress in a checkpoint under the
session's shared folder, and writes each micro-batch so that replaying the batch
after a failure rewrites the same output: a restart neither loses nor repeats
input. ``trigger(availableNow=True)`` processes what has landed and stops, which
suits a scheduled run; drop it to run continuously.
"""
