"""Reusable DataFrame operators: interval expansion, customer movement, quality
rules, as-of matching, runs, rolling distinct counts, graph components and sketches."""
