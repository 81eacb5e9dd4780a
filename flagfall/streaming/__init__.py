"""The warehouse's jobs as Structured Streaming queries.

Each job takes streams of files or of raw rows and returns an unstarted writer, so the caller chooses
the trigger. Every sink is idempotent, which gives exactly-once results when restarting from a checkpoint.
"""
