"""Storage for job outputs: Parquet folders, scratch space and incrementally updated tables."""
