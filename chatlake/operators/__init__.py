"""Reusable DataFrame operators: dedup, joins, numbering, user sets and sketches."""
