"""Streaming jobs that incrementally update warehouse tables as files arrive.

Insurance records can arrive months late and must still be processed, so no watermark could safely
expire state. Rather than let Spark's state store grow to the size of the full dataset, these jobs
keep their state in warehouse tables, where it is committed atomically with their results and can
be queried.
"""
