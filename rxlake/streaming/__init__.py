"""Incremental and streaming jobs.

Streaming jobs run a stateful aggregation in update mode: the state store (in the
checkpoint folder) keeps one row per key, and every micro-batch writes the keys it
changed to a changelog folder named by its batch id.  Writing a batch folder with
overwrite makes a replayed batch idempotent, so a stop and restart from the same
checkpoint neither loses nor double-applies rows.  The current table is the last
changelog row per key.
"""
