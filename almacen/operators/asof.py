"""The last known value so far within a group: a running "as of" lookup.

A window ``last(value, ignorenulls).over(partitionBy(group).orderBy(...))``
sorts each group in one task, which stalls when one group holds a large
share of the rows.  Here the rows are range-partitioned on (group, order),
so a big group is split over several ranges; each range computes its own
running last value, and the last value of earlier ranges is carried into
the groups that a range boundary cuts.  Only such cut groups need a carry,
and a boundary cuts at most one group, so the carry table has at most about
two rows per range: small enough to broadcast whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.session import checkpoint_lineage

_PART = "__asof_part"


def running_in_group(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    sums: Sequence[str] = (),
    lasts: Sequence[str] = (),
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Running sums and last non-null values within each group, up to and including each row.

    Adds ``<name>_so_far`` for every column in ``sums`` (running sum) and in
    ``lasts`` (last non-null value).  Rows are taken in ``order`` within the
    group (ties in an arbitrary but fixed order); ``group`` must not be null.
    """
    n = buckets or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # A hash of the row breaks ties deterministically, so a recomputed stage
    # assigns every row to the same range; identical rows are interchangeable.
    salted = df.withColumn("__salt", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    full_order = [*order, F.col("__salt").asc()]
    # Range ids are assigned once and checkpointed, so the branch that
    # summarises each range and the branch that reads it agree on them.
    ranged = checkpoint_lineage(
        salted.repartitionByRange(n, F.col(group).asc(), *full_order).withColumn(_PART, F.spark_partition_id())
    )
    running = Window.partitionBy(_PART, group).orderBy(*full_order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({
        **{f"__s_{c}": F.sum(c).over(running) for c in sums},
        **{f"__l_{c}": F.last(F.col(c), ignorenulls=True).over(running) for c in lasts},
        "__rn": F.row_number().over(Window.partitionBy(_PART, group).orderBy(*full_order)),
    })
    # Running values at the last row of each (range, group) summarise that range.
    ends = local.groupBy(_PART, group).agg(
        *[F.max_by(f"__s_{c}", "__rn").alias(f"__es_{c}") for c in sums],
        *[F.max_by(f"__l_{c}", "__rn").alias(f"__el_{c}") for c in lasts],
    )
    # A group spans several ranges only where a range boundary cuts it.
    cut = ends.groupBy(group).agg(F.count(F.lit(1)).alias("__parts")).where(F.col("__parts") > 1).select(group)
    earlier = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.join(cut, group, "left_semi").select(
        _PART,
        group,
        *[F.sum(f"__es_{c}").over(earlier).alias(f"__cs_{c}") for c in sums],
        *[F.last(f"__el_{c}", ignorenulls=True).over(earlier).alias(f"__cl_{c}") for c in lasts],
    )
    joined = local.join(F.broadcast(carry), [_PART, group], "left")
    out = [F.col(f"`{c}`") for c in df.columns]
    for c in sums:
        zero = F.lit(0).cast(joined.schema[f"__s_{c}"].dataType)
        out.append((F.coalesce(f"__s_{c}", zero) + F.coalesce(f"__cs_{c}", zero)).alias(f"{c}_so_far"))
    for c in lasts:
        out.append(F.coalesce(f"__l_{c}", f"__cl_{c}").alias(f"{c}_so_far"))
    return joined.select(*out)


def last_value_so_far(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    value: str,
    out: str,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the rows of the same ``group`` up to this row."""
    result = running_in_group(df, group, order, lasts=[value], buckets=buckets)
    return result.withColumnRenamed(f"{value}_so_far", out)
