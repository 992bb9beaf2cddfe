"""Format conversations as training text using only built-in Spark functions."""
