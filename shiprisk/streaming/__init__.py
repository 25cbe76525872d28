"""Structured Streaming jobs that incrementally update persistent tables and resume from checkpoints."""
