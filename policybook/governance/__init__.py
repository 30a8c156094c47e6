"""Warehouse governance: SQL catalog, release diffs, access control and data retention."""
