"""sources of courtline."""
