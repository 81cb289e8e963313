"""Streaming jobs over landed tables, with checkpointed progress."""
