"""Reports built from the query log."""
