"""Data sources and storage: CSV feeds, Parquet extracts and warehouse tables."""
