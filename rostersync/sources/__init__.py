"""Sources and sinks: table and entry readers, the versioned mirror store, the stats table."""

from rostersync.sources.store import MirrorStore, new_job_dir, shared_work_dir
from rostersync.sources.tables import (
    flatten_attribute_map,
    read_entries,
    read_jdbc_table,
    read_table,
    read_tables,
    table_path,
    write_jdbc_table,
)

__all__ = [
    "MirrorStore",
    "flatten_attribute_map",
    "new_job_dir",
    "read_entries",
    "read_jdbc_table",
    "read_table",
    "read_tables",
    "shared_work_dir",
    "table_path",
    "write_jdbc_table",
]
