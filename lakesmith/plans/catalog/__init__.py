"""Catalog-wide reports built from the `lake_*` metadata listings.

The listings can come from any catalog; `export.export_listings` writes them for a `Lake`.
"""
