"""Publishing tables in one step and recording loaded files."""

from tidewater.sinks.table_store import AuditFailed, TableStore, job_store

__all__ = ["AuditFailed", "TableStore", "job_store"]
