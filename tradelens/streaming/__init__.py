"""File-stream ingest of landed monthly reports."""
