"""functions of courtline."""
