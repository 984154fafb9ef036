"""Reading source exports and publishing layer tables."""

from ledgerloom.sources.tables import read_table, conform
from ledgerloom.sources.store import TableStore, work_root, fresh_store

__all__ = ["read_table", "conform", "TableStore", "work_root", "fresh_store"]
