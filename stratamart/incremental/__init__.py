"""Incremental load jobs that apply new batches to existing tables without a full reload."""
