"""Structured Streaming jobs over the sales table and the profile change feed."""
