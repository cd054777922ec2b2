"""Destination tables stored as Parquet tables in the Spark catalog."""

from instep.warehouse.state import Progress, StoredTable
from instep.warehouse.tables import Report, Warehouse

__all__ = ["Progress", "Report", "StoredTable", "Warehouse"]
