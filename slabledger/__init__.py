"""Spark jobs that load trading-card sales and grading populations to typed, deduplicated tables."""

__version__ = "0.1.0"
