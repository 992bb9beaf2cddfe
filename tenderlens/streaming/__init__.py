"""Structured Streaming jobs that incrementally update tables from listings, pages and records."""
