"""Structured Streaming jobs built from the same operators as the batch plans.

Each job keeps its offsets and state in its own checkpoint folder and writes through
``foreachBatch`` with replay-safe partition overwrites, so a restart or a replayed micro-batch
leaves the stored tables unchanged.
"""
