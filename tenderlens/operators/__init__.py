"""DataFrame transformations that extract, match, clean and summarise tender data."""
