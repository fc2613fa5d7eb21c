"""Structured Streaming jobs. Each resumes from its checkpoint directory and processes batches idempotently."""
