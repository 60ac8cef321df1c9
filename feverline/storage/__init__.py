"""Output storage: restart-safe Parquet tables, the shared scratch directory and databases."""
