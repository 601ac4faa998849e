"""Data marts built on the order tables: extended rankings, daily backlog and monthly revenue.

All of them pre-aggregate lines per order before any shuffle, so large orders do not cause skew.
"""
