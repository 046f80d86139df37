"""Readers: feed captures, topic records, the lake, records and text tables."""
