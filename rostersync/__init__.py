"""rostersync: directory synchronisation and workforce analytics on Spark.

Export entries are validated, folded per account and merged into a versioned
account mirror that keeps removed accounts as tombstones; reports, reporting-tree
analytics, issue-tracker views and usage metrics are built from the mirror and
the tracker's tables. See ``rostersync.jobs`` for ready-to-run jobs.
"""

__version__ = "0.1.0"
