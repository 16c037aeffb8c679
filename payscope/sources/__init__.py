"""Scans, landing and sinks of the raw feeds and stage tables."""

from payscope.sources.tables import (
    csv_ready,
    feeds_version,
    land_contract_feed,
    read_table,
    scan_csv,
    table_path,
    write_csv,
    write_parquet,
)

__all__ = [
    "csv_ready", "feeds_version", "land_contract_feed", "read_table", "scan_csv", "table_path",
    "write_csv", "write_parquet",
]
