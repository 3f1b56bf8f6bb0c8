"""Readers for the landing tables and writers for the stored tables."""

from kirana.sources.tables import (read_alias_map, read_catalog, read_city_geo,
                                   read_festival_calendar, read_raw_csv,
                                   read_txn_raw, table_path)
from kirana.sources.sinks import (write_csv, write_parquet,
                                  write_partitioned)

__all__ = [
    "read_alias_map", "read_catalog", "read_city_geo",
    "read_festival_calendar", "read_raw_csv", "read_txn_raw", "table_path",
    "write_csv", "write_parquet", "write_partitioned",
]
