"""Idempotent batch jobs that read from a lake, apply operators and write the result."""
