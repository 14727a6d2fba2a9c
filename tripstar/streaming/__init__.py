"""Incremental loads over landing folders with Structured Streaming."""
