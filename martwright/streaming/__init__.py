"""Structured Streaming jobs that update stored tables as extracts arrive.

Extracts can arrive weeks late and correct any record, so the jobs use no watermarks and never drop late data.
Each job produces the same result regardless of arrival order or batching, and resumes from its checkpoint.
"""
