"""Generic DataFrame operators used by the warehouse plans."""

from almacen.operators.columns import (
    default_columns,
    drop_columns,
    drop_null_keys,
    project_strict,
    project_tolerant,
    rename_keys,
    require_columns,
    require_rows,
    resolve_column_alias,
    status_in_set,
)
from almacen.operators.keys import count_before, dense_key, prefix_sum

__all__ = [
    "count_before",
    "default_columns",
    "dense_key",
    "drop_columns",
    "drop_null_keys",
    "prefix_sum",
    "project_strict",
    "project_tolerant",
    "rename_keys",
    "require_columns",
    "require_rows",
    "resolve_column_alias",
    "status_in_set",
]
