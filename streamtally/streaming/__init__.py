"""Streaming forms with checkpointed state, streaming windows, result tables and routing."""
