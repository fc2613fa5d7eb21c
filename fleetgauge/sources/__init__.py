"""Readers for tables, exported files, logs and message streams."""
