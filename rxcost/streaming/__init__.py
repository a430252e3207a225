"""Structured Streaming jobs over arriving quotes and the audit call log."""
