"""Structured Streaming versions of the jobs, reading from file feeds.

Each ``start_...`` function returns a running query that incrementally updates warehouse tables, and
a companion reader returns the current result. Late data is always accepted, so there are no
watermarks. Spark's state store is not used, since it could never evict state without them.
Processed keys are tracked in ledger tables instead, and each micro-batch reads and rewrites only
the partitions it affects.
"""
