"""Scans of the archive's inputs: listings, headers, catalogs, inventories and id lists."""

from .archive import ARCHIVE_TABLES, ScanResult, read_table, table_path

__all__ = ["ARCHIVE_TABLES", "ScanResult", "read_table", "table_path"]
