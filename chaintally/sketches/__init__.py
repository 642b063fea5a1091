"""Approximate queries with documented error bounds, for cases where an exact result requires a large shuffle."""
