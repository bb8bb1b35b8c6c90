"""Structured Streaming sources, sinks and the bike listing jobs."""
