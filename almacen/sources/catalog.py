"""Reading the raw tables of a folder as a catalog of lazy DataFrames.

A raw folder holds one entry per table, named by the table: a Parquet file
or folder (``orders.parquet``), a CSV file or folder (``orders.csv``), or a
bare folder of part files (``orders/``).  Declared types are applied by
column name, in any column order; a declared column that is absent is simply
missing, and undeclared columns are kept after the declared ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from almacen.functions.numbers import parse_decimal, parse_int, parse_long
from almacen.functions.timestamps import timestamp_of
from almacen.sources import fs
from almacen.sources.schemas import RAW_SCHEMAS

# Text read as missing in CSV files.
CSV_NULL_TOKENS = ("NA", "null", "")

_FORMATS = ("parquet", "csv")


def _convert(col: Column, source: DataType, target: DataType) -> Column:
    """Bring a column to its declared type without ever failing the job."""
    if source == target:
        return col
    if isinstance(target, LongType):
        return parse_long(col, source)
    if isinstance(target, IntegerType):
        return parse_int(col, source)
    if isinstance(target, DecimalType):
        return parse_decimal(col, target.precision, target.scale, source)
    if isinstance(target, TimestampNTZType):
        return timestamp_of(col, source, fraction=True)
    if isinstance(target, StringType):
        return col.cast(StringType())
    return col.try_cast(target)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply declared types by column name.

    Declared columns come first, in declared order; absent ones are left out.
    Names match exactly, or else ignoring case.
    """
    by_lower = {c.lower(): c for c in df.columns}
    present = {f.name: f for f in df.schema.fields}
    cols, used = [], set()
    for field in schema.fields:
        name = field.name if field.name in present else by_lower.get(field.name.lower())
        if name is None:
            continue
        used.add(name)
        cols.append(_convert(F.col(f"`{name}`"), present[name].dataType, field.dataType).alias(field.name))
    extra = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*cols, *extra)


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _null_tokens_to_null(df: DataFrame) -> DataFrame:
    tokens = list(CSV_NULL_TOKENS)
    return df.select(
        *[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def _locate(
    spark: SparkSession, folder: str, table: str, entries: dict[str, bool] | None = None
) -> tuple[str, str] | None:
    """Where a table lives in ``folder`` and its format; ``entries`` is the folder listing if known."""
    if entries is None:
        entries = dict(fs.list_dir(spark, folder))
    for fmt in _FORMATS:
        name = f"{table}.{fmt}"
        if name in entries:
            return fs.join(folder, name), fmt
    if entries.get(table):
        inner = [n for n, _ in fs.list_dir(spark, fs.join(folder, table)) if not n.startswith(("_", "."))]
        fmt = "csv" if any(n.endswith(".csv") for n in inner) else "parquet"
        return fs.join(folder, table), fmt
    return None


def read_raw_table(spark: SparkSession, path: str, fmt: str, schema: StructType | None) -> DataFrame:
    """Read one raw table, applying its declared schema by name when given."""
    if fmt == "csv":
        df = _null_tokens_to_null(_csv_reader(spark).csv(path))
    else:
        df = spark.read.parquet(path)
    return conform_to_schema(df, schema) if schema is not None else df


class RawCatalog(Mapping[str, DataFrame]):
    """A mapping from table name to a lazily read, schema-conformed DataFrame."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, tables=None) -> RawCatalog:
        """Catalog of the declared raw tables found in ``folder``.

        ``tables`` limits which tables are looked up; by default every
        declared raw table that exists is read.
        """
        wanted = tuple(tables) if tables is not None else tuple(RAW_SCHEMAS)
        found = {}
        entries = dict(fs.list_dir(spark, folder))
        for table in wanted:
            where = _locate(spark, folder, table, entries)
            if where is not None:
                path, fmt = where
                found[table] = read_raw_table(spark, path, fmt, RAW_SCHEMAS.get(table))
        return cls(found)

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self._tables[name]
        except KeyError:
            raise ValueError(f"raw table '{name}' is missing") from None

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def get(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        return self._tables.get(name, default)

    def with_table(self, name: str, df: DataFrame) -> RawCatalog:
        tables = dict(self._tables)
        tables[name] = df
        return RawCatalog(tables)
