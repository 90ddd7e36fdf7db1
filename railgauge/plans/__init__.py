"""Idempotent batch jobs that read input directories, apply operators and publish tables."""
