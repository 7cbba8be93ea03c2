"""Projections, column defaults and schema guards.

Three projection policies are used by the warehouse builders:

* strict    -- every requested column must exist (:func:`project_strict`);
* validated -- a ``ValueError`` names every missing column (:func:`require_columns`);
* tolerant  -- missing columns are left out (:func:`project_tolerant`).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def project_strict(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select columns in order; fail if one is absent."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*cols)


def project_tolerant(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select, in the requested order, the requested columns that exist."""
    return df.select(*[c for c in cols if c in df.columns])


def rename_keys(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by map, ignoring absent names and names whose target is taken."""
    usable = {old: new for old, new in mapping.items() if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(usable) if usable else df


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns that are present."""
    return df.drop(*[c for c in cols if c in df.columns])


def default_columns(df: DataFrame, defaults: Mapping[str, tuple[object, DataType | str]]) -> DataFrame:
    """Add each absent column as a typed constant."""
    add = {name: F.lit(value).cast(dtype) for name, (value, dtype) in defaults.items() if name not in df.columns}
    return df.withColumns(add) if add else df


def resolve_column_alias(df: DataFrame, aliases: Sequence[str]) -> str | None:
    """The first column, in table order, whose lower-cased name is an alias."""
    wanted = {a.lower() for a in aliases}
    for c in df.columns:
        if c.lower() in wanted:
            return c
    return None


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows where any of the key columns is null."""
    return df.dropna(subset=list(keys))


def status_in_set(col: Column, values: Sequence[str]) -> Column:
    """Case-sensitive membership; a null status gives false."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def require_columns(df: DataFrame | None, table: str, cols: Sequence[str]) -> DataFrame:
    """Reject a missing table, or name every missing column."""
    if df is None:
        raise ValueError(f"table '{table}' is missing")
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"table '{table}' lacks columns: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Reject a table that has no rows (runs one short job)."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")
    return df
