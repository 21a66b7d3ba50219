"""plans of courtline."""
