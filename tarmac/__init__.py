"""tarmac: a Spark-native batch and streaming load for flight-operations data.

Raw on-time lines are cleansed, checked against the warehouse column rules,
resolved against insert-if-absent airport and airline dimensions, promoted to
facts or quarantined, and published one batch at a time.  Reports, audits,
graph and model jobs read the same lazily built DataFrames, so Catalyst plans
each of them end to end.
"""

__all__ = ["schemas"]
