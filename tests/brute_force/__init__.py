"""Brute-force Python reference implementations of queries that cannot be expressed in SQL."""
