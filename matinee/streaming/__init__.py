"""Streaming jobs that incrementally update stored tables from ratings, tags and metadata.

No job uses a watermark, because late rows must never be dropped. Small state that needs no join is kept in Spark's
state store. State that grows with the log (per event, pair, user or film) is kept in a stored table and joined with
each micro-batch. Results do not depend on arrival order, batch sizes or restarts.
"""
