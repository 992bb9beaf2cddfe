"""Public-tender analytics on Spark: from stored portal pages to a clean dataset and insights."""

__version__ = "0.1.0"
