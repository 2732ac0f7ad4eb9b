"""Term statistics for large text collections, computed with Spark DataFrames."""

__version__ = "0.2.0"
