"""Models that predict late shipments and SQL statement run times."""
