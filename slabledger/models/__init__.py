"""Models trained on the sales table. Parameters are fitted by aggregation and stored as tables."""
