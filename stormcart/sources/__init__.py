"""Sources and sinks: declared schemas, readers, Parquet layers and publication."""

from stormcart.sources.readers import (
    name_by_position,
    parse_fixed_width,
    read_csv_header,
    read_csv_positional,
    read_fixed_width,
    read_gazetteer_csv,
    read_parquet,
)
from stormcart.sources.sinks import publish_tables, read_published, write_parquet
from stormcart.sources.tables import RawTables, read_table, table_path

__all__ = [
    "RawTables",
    "name_by_position",
    "parse_fixed_width",
    "publish_tables",
    "read_csv_header",
    "read_csv_positional",
    "read_fixed_width",
    "read_gazetteer_csv",
    "read_parquet",
    "read_published",
    "read_table",
    "table_path",
    "write_parquet",
]
