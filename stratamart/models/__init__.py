"""Models trained on warehouse data, each stored with its evaluation metrics."""
