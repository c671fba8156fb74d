"""Replay-safe writers for the serving tables."""
