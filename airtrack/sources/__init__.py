"""Readers and writers: stored tables, delivered airing and attribution files, CSV."""

from airtrack.sources.tables import read_table, register_tables
from airtrack.sources.deliveries import (
    DELIVERED_COLUMNS,
    attribution_scan,
    delivery_catalog,
    landed_files,
    newest_delivery,
    newest_delivery_files,
)

__all__ = [
    "read_table",
    "register_tables",
    "landed_files",
    "DELIVERED_COLUMNS",
    "attribution_scan",
    "delivery_catalog",
    "newest_delivery",
    "newest_delivery_files",
]
