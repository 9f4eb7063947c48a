"""Structured Streaming jobs that keep a warehouse up to date, with one commit per micro-batch."""
