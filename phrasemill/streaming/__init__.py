"""Structured Streaming jobs for incoming comments and ratings."""
