"""The bronze, silver and gold warehouse layers and the jobs that load them."""
