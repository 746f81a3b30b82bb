"""Data quality checks for each layer, and the suites that run them after a load."""
