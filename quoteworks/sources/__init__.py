"""Readers for landed tables and topic sources, batch and streaming."""

from quoteworks.sources.tables import read_table
from quoteworks.sources.workdir import new_work_dir, shared_work_root

__all__ = [
    "new_work_dir",
    "read_table",
    "shared_work_root",
]
