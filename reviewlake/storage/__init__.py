"""Storage layer: a Parquet warehouse with atomic commits, and scratch space for running jobs."""
