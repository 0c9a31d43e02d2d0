"""NumPy helpers that work on one bounded block of rows inside a Spark task."""
