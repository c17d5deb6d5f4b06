"""Readers: stored history, landed report text, archive listings, download pages."""
