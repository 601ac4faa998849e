"""Input readers for Parquet tables, the order source and delimited files."""
