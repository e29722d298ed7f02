"""Structured Streaming jobs that keep demand tables current as the sales log lands."""
