"""operators of courtline."""
