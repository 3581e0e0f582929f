"""Structured Streaming helpers and stream jobs."""
