"""Statistics for high-dimensional vector columns."""
