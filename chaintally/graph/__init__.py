"""Iterative payment graph algorithms. Each iteration is materialized in the shared directory to truncate lineage."""
