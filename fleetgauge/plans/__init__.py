"""Batch jobs. Each reads from a source, applies operators and writes or returns the results."""
