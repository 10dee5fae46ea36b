"""Typed reads, writes and clustered layouts of the dealership tables."""
