"""Structured Streaming jobs over the arriving deed export."""
