"""Structured Streaming jobs that keep late-arriving data and resume without losing or duplicating rows."""
