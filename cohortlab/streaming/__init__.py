"""Structured Streaming jobs over the service tables (checkpointed, restartable)."""
