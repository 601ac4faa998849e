"""Versioned table operations: schema evolution, merges, deletes and rollbacks."""
