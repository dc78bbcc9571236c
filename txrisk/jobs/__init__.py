"""Batch job entry points that take paths, run end to end and write their results."""
