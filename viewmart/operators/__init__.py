"""DataFrame-to-DataFrame transformations.

A *log* is any DataFrame with the columns ``Contract, AppName, TotalDuration, Date``. Operators that also require
``record_id``, ``device_id`` or ``started_at`` document this. String comparisons are always exact.
"""
