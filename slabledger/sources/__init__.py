"""Readers and writers for landed files, the warehouse, flat files and databases."""
