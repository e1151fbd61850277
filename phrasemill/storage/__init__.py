"""Storage for job output: atomically replaced Parquet folders and scratch space."""
