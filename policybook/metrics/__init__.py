"""Governed metrics, defined once and computed consistently across all dimensions."""
