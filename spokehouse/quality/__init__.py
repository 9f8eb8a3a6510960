"""Data quality checks, audits and suggested fixes for the feeds and the stored tables."""
