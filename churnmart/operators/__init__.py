"""Relational operators of the warehouse: cleaning, deduplication, keys, dimensions, links, facts and reports."""
