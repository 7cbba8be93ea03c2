"""Raw table schemas, catalog reading and table writers."""

from almacen.sources.catalog import RawCatalog, conform_to_schema, read_raw_table
from almacen.sources.schemas import RAW_SCHEMAS, RAW_TABLES

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawCatalog", "conform_to_schema", "read_raw_table"]
