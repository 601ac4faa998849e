"""Medallion pipeline: order source to Bronze, Silver and the Gold ranking of unshipped orders."""
