"""Dense surrogate keys and global running totals without a single-task window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task.  The operators here instead range-partition the rows on the ordering
columns, work inside each range in parallel, and add the totals of all
earlier ranges, which come from a table with one row per range (so its size
is bounded by the number of ranges, never by the data, and it is safe to
broadcast).

The range ids are assigned once and the rows checkpointed to the shared
checkpoint folder: the range boundaries come from a sample, and the branch
that counts each range and the branch that numbers its rows must see the
same assignment even when the input order is not deterministic or a task
is recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.session import checkpoint_lineage

_PART = "__range_part"
_POS = "__range_pos"


def _range_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def sort_orders(cols: Sequence[str | Column], descending: Sequence[bool] | None = None) -> list[Column]:
    """Ascending (or descending) sort orders with nulls first (last when descending)."""
    out = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        desc = bool(descending[i]) if descending else False
        out.append(col.desc_nulls_last() if desc else col.asc_nulls_first())
    return out


def dense_key(
    df: DataFrame,
    name: str,
    order_cols: Sequence[str],
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Prepend ``name``: a dense 1..N key in the order of ``order_cols``.

    Ordering is ascending, nulls first, text by code point.  Rows equal in
    every ordering column take consecutive keys; when ``order_cols`` covers
    every column, the keys do not depend on how the input is partitioned.

    Within each range the rows are sorted and numbered by their position in
    the partition (the low 33 bits of ``monotonically_increasing_id``), so no
    second shuffle is needed to number them.  The table of range sizes has
    one row per range, so it is broadcast.
    """
    # A unique id as the last sort column lets the range partitioner split a
    # large group of identical rows; such rows are interchangeable, so the
    # keys they receive do not depend on it.
    salted = df.withColumn("__salt", F.monotonically_increasing_id())
    orders = sort_orders([*order_cols, "__salt"])
    ranged = checkpoint_lineage(
        salted.repartitionByRange(_range_count(df, buckets), *orders)
        .sortWithinPartitions(*orders)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33))
    )
    sizes = ranged.groupBy(_PART).agg((F.max(_POS) + 1).alias("__size"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("__size").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    keyed = ranged.join(F.broadcast(offsets), _PART)
    return keyed.select((F.col("__offset") + F.col(_POS) + 1).cast("bigint").alias(name), *[F.col(f"`{c}`") for c in df.columns])


def prefix_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    out: str,
    *,
    inclusive: bool = False,
    total: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows earlier in ``order``.

    ``order`` should be a total order over the rows (ties are summed in an
    arbitrary order).  With ``inclusive`` the row's own value is included.
    With ``total``, that column receives the sum over all rows; it is taken
    from the per-range table, so it costs no extra pass.
    """
    ranged = checkpoint_lineage(
        df.repartitionByRange(_range_count(df, buckets), *order).withColumn(_PART, F.spark_partition_id())
    )
    totals = ranged.groupBy(_PART).agg(F.sum(value).alias("__total"))
    offsets = totals.select(
        _PART,
        F.sum("__total").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)).alias("__offset"),
        F.sum("__total").over(Window.partitionBy()).alias("__grand"),
    )
    end = Window.currentRow if inclusive else -1
    within = F.sum(value).over(Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, end))
    result = ranged.withColumn("__within", within).join(F.broadcast(offsets), _PART)
    zero = F.lit(0).cast(result.schema[value].dataType)
    running = F.coalesce(F.col("__offset"), zero) + F.coalesce(F.col("__within"), zero)
    extra = [F.coalesce(F.col("__grand"), zero).alias(total)] if total else []
    return result.withColumn(out, running).select(*[F.col(f"`{c}`") for c in df.columns], out, *extra)


def count_before(
    df: DataFrame, value: str, out: str, *, descending: bool = False, total: str | None = None
) -> DataFrame:
    """Add ``out``: how many rows have a strictly smaller (or larger) non-null ``value``.

    Rows are first collapsed to one per distinct value with its multiplicity,
    so a value held by a large share of rows costs one row here; the counts
    then join back on the value.  A null value gets 0 and is never counted.
    With ``total``, that column receives the number of rows (nulls included).
    """
    v = F.col(value)
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    order = [v.desc_nulls_last() if descending else v.asc_nulls_last()]
    before = prefix_sum(hist, order, "__n", "__before", total="__all").select(
        F.col(value).alias("__v"), "__before", "__all"
    )
    joined = df.join(before, df[value].eqNullSafe(before["__v"]), "left")
    counted = F.when(v.isNull(), F.lit(0)).otherwise(F.col("__before")).cast("bigint")
    cols = [*[F.col(f"`{c}`") for c in df.columns], counted.alias(out)]
    if total:
        cols.append(F.col("__all").cast("bigint").alias(total))
    return joined.select(*cols)


def position_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in ``order``.

    ``order`` must make rows within a group distinct.  Positions come from a
    running count over (group, order) computed range by range, minus the
    number of rows in earlier groups, so a group of any size is spread over
    many tasks (unlike a window partitioned by the group).
    """
    keyed = df.withColumn("__one", F.lit(1).cast("bigint"))
    group_order = [F.col(g).asc_nulls_first() for g in group]
    running = prefix_sum(keyed, [*group_order, *order], "__one", "__global")
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__size"))
    starts = prefix_sum(sizes, group_order, "__size", "__start").select(
        *[F.col(g).alias(f"__g_{g}") for g in group], "__start"
    )
    same = None
    for g in group:
        cond = F.col(g).eqNullSafe(F.col(f"__g_{g}"))
        same = cond if same is None else same & cond
    joined = running.join(starts, same)
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("__global") - F.col("__start")).alias(out))


def count_before_many(
    df: DataFrame, specs: Sequence[tuple[str, str, bool]], *, total: str | None = None
) -> DataFrame:
    """:func:`count_before` for several columns in one range-partitioned pass.

    ``specs`` lists ``(value column, output column, descending)``; each
    output counts the rows with a strictly smaller (or, descending, larger)
    non-null value of its column, and a null value gets 0.  The value
    histograms of all columns are stacked into one table keyed by (column
    number, value), so a single running count serves every column, and each
    column's count starts where the previous column's rows end.  Values must
    fit ``decimal(38,2)``.  With ``total``, that column receives the number
    of rows.
    """
    key_type = "decimal(38,2)"

    def key(value: str, descending: bool) -> Column:
        k = F.col(value).cast(key_type)
        return -k if descending else k

    hists = [
        df.groupBy(key(value, desc).alias("__key")).agg(F.count(F.lit(1)).alias("__n")).withColumn("__m", F.lit(i))
        for i, (value, _, desc) in enumerate(specs)
    ]
    stacked = hists[0]
    for h in hists[1:]:
        stacked = stacked.unionByName(h)
    running = prefix_sum(stacked, [F.col("__m").asc(), F.col("__key").asc_nulls_last()], "__n", "__before")
    sizes = stacked.groupBy("__m").agg(F.sum("__n").alias("__rows"))
    # One row per column in ``specs``: a tiny window, broadcast below.
    starts = sizes.select(
        "__m",
        "__rows",
        F.coalesce(
            F.sum("__rows").over(Window.orderBy("__m").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__start"),
    )
    counts = running.join(F.broadcast(starts), "__m").select(
        "__m", "__key", (F.col("__before") - F.col("__start")).alias("__c"), "__rows"
    )
    out = df
    for i, (value, name, desc) in enumerate(specs):
        part = counts.where(F.col("__m") == i).select(
            F.col("__key").alias(f"__k{i}"), F.col("__c").alias(name), F.col("__rows").alias(f"__r{i}")
        )
        out = out.join(part, key(value, desc).eqNullSafe(F.col(f"__k{i}")), "left").drop(f"__k{i}")
        out = out.withColumn(name, F.when(F.col(value).isNull(), F.lit(0)).otherwise(F.col(name)).cast("bigint"))
    cols = [*[F.col(f"`{c}`") for c in df.columns], *[F.col(name) for _, name, _ in specs]]
    if total:
        cols.append(F.col("__r0").cast("bigint").alias(total))
    return out.select(*cols)
