"""Readers and writers for input tables, exports and job state persisted between runs."""
