"""Near-duplicate detection and removal for lines and documents."""
