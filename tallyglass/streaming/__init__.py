"""Streaming jobs that incrementally update profiles and tables."""
