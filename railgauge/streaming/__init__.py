"""Structured Streaming jobs. Each run processes all available input files, then stops."""
