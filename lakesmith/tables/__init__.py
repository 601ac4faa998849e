"""Versioned tables: immutable Parquet folders, and a commit log that tracks the active ones.

    <layer location>/<namespace>/<table>/data/lake_write=<id>/   written by `DataFrame.write`
    <layer location>/<namespace>/<table>/log/<number>.json       one small record per commit

Data is written before its log record, so a failed job leaves the table unchanged. Files are
never overwritten or deleted. Each table supports one writer at a time.
"""
