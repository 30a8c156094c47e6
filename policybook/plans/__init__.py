"""Warehouse layers (raw tables, staging views and marts) and the jobs that build them."""
