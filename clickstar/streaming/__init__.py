"""Structured Streaming jobs over feed envelopes arriving as files."""
