"""Streaming and incremental jobs.

Each job reads a feed with Structured Streaming and handles every
micro-batch in ``foreachBatch``.  State lives in tables under the shared
folder: the clean ledger itself decides which events are new (a keyed
anti join against the affected block dates), so a repeated delivery is
dropped however late it comes, and aggregates are upserted by key.  A
restarted query replays its last uncommitted batch; because every write is
keyed, the replay adds nothing twice.
"""
