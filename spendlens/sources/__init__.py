"""Inputs and outputs: tables, CSV exports, topic logs and result storage."""

from spendlens.sources.storage import job_location, read_snapshot, run_location, work_root, write_snapshot
from spendlens.sources.tables import read_csv_export, read_table, write_csv_export
from spendlens.sources.topics import TopicLog

__all__ = [
    "TopicLog",
    "job_location",
    "read_csv_export",
    "read_snapshot",
    "read_table",
    "run_location",
    "work_root",
    "write_csv_export",
    "write_snapshot",
]
