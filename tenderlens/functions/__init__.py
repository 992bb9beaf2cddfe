"""Column expressions for strings, prices and dates, plus a per-page HTML parser."""
