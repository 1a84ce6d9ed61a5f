"""Structured Streaming jobs. Each resumes from the checkpoint kept in its store."""
