"""Structured Streaming jobs over mark files landing in folders: the session table,
per-slot counts, absence runs, per-school day counts and capture-lag monitoring.

Each job keeps its progress in a checkpoint folder, so a restart resumes where the
last committed micro-batch ended. Sinks are changelogs keyed by the aggregate's
key: every micro-batch writes the new values of the keys it changed under its own
batch id (rewriting the same folder if the batch is replayed), and the current
table is the latest value of each key.
"""
