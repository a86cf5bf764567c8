"""Structured Streaming jobs: file-stream ingest, late-row dedupe, running daily counts, gap
sessions, sliding-window distinct users, stateful counter deltas, account upserts and a
time-bounded stream-stream join."""
