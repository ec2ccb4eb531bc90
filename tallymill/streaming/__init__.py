"""Streaming jobs that update tables. Each reuses its batch job's transformations and is safe to stop at any time."""
