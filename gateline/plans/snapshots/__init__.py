"""Jobs that process successive snapshots of the status feed.

Each snapshot supersedes the previous one, so snapshots are not additive. Only *complete* snapshots
are processed: those whose log entry has a non-null ``arrived_at``. They are ordered by ``taken_at``
and then by ``snapshot_id``, regardless of arrival order.
"""
