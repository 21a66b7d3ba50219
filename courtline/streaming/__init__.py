"""streaming of courtline."""
