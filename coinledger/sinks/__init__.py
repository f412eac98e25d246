"""Crash-safe writers for facts, queue snapshots, history and audit tables."""

__all__ = [
]
