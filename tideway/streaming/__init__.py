"""Structured Streaming versions of the jobs that must stay current as data lands.

Each stream takes in the new files of its landed tables (`readStream`), and a
`foreachBatch` sink keeps its results in versioned tables. Sinks are
idempotent per micro-batch id, so a restart from the stream checkpoint
re-runs an unfinished batch without losing or doubling rows. No watermark
is used: re-deliveries and late rows are honored however late they come,
because the state lives in tables, not in bounded stream state.
"""
