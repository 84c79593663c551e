"""Structured Streaming jobs that incrementally update stored tables as readings, archives and pixels arrive."""
