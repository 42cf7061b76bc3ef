"""Sinks with atomic writes: totals, archives, keyed tables and databases."""
