"""Structured Streaming jobs that incrementally update saved outputs and resume after a restart."""
