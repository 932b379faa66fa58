"""Reads: CSV logs with declared schemas, landing listings, named tables."""
