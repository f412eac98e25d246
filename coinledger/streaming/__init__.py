"""Structured Streaming jobs over landed chart attempts (samples, hourly bars, daily load)."""

__all__ = []
