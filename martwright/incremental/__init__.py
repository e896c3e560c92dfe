"""Incrementally update stored tables from new extracts, without a full rebuild."""
