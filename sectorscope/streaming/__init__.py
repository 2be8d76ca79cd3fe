"""Structured Streaming refresh of the news figures as article files land."""
