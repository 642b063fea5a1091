"""Structured Streaming jobs that update tables incrementally, handling late and duplicate raw records."""
