"""Structured Streaming jobs that update tables as users, events and scores arrive."""
