"""Data sources and sinks: input folders, report files and the warehouse."""
