"""A Spark warehouse for an insurer's book of business: ingestion, marts, metrics and checks."""

__version__ = "0.1.0"
