"""Reusable DataFrame operators: versions, ordered scans, checks, changes, feed merge."""
