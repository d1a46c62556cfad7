"""Structured Streaming jobs over the sales change stream and the raw landing folder."""
