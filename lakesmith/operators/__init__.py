"""Skew-tolerant DataFrame transformations that scale even when one key has a third of the rows."""
