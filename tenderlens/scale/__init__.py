"""Domain-agnostic utilities that preserve parallelism under key skew."""
