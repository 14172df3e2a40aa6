"""Reusable operators: range joins, top-k, interval merging, sketches, sampling, synthesis."""
