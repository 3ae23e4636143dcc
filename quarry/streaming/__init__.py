"""Structured Streaming jobs over the chat log."""
