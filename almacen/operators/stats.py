"""Exact order statistics without collecting a group into one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.operators.keys import prefix_sum


def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, percents: Mapping[str, int], count_col: str = "n"
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group`` (null a group).

    The p-th percentile is the smallest value ``v`` with at least p% of the
    group's values ``<= v``, i.e. the value at 1-based rank ``ceil(p * n / 100)``.

    Values are first collapsed to (group, value, multiplicity), so repeated
    values cost one row.  Cumulative counts come from a range-partitioned
    prefix sum over (group, value), minus the rows of earlier groups, so even
    a group holding a large share of the rows is spread over many tasks.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__m"))
    order = [F.col(group).asc_nulls_first(), F.col(value).asc()]
    cumulative = prefix_sum(hist, order, "__m", "__cum", inclusive=True)
    sizes = hist.groupBy(group).agg(F.sum("__m").alias(count_col))
    starts = prefix_sum(sizes, [F.col(group).asc_nulls_first()], count_col, "__start").select(
        F.col(group).alias("__g"), count_col, "__start"
    )
    joined = cumulative.join(starts, cumulative[group].eqNullSafe(starts["__g"]))
    within = F.col("__cum") - F.col("__start")
    aggs = [F.first(count_col).alias(count_col)]
    for name, p in percents.items():
        rank = F.floor((F.col(count_col) * F.lit(int(p)) + F.lit(99)) / F.lit(100))
        aggs.append(F.min(F.when(within >= rank, F.col(value))).alias(name))
    return joined.groupBy(group).agg(*aggs)
