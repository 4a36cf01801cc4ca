"""Batch entry points: each takes input and output locations and commits its work as one run."""
