"""Data quality: the declared checks, load monitoring, audits and profiling."""
