"""Reusable table operators: cleaning, keys, merges, joins, profiling and checks."""
