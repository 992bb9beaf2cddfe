"""Reports on competition, vendors, prices and integrity, computed from raw vendor records."""
