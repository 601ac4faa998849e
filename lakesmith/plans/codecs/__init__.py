"""Parquet codec selection for Bronze, using a full benchmark or a sample-based estimate."""
