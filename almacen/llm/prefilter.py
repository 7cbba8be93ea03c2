"""A cheap first pass for joins of whole texts with a part of the ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bitmaps of 32,768 bits each: 4 MB in all, whatever the number of ids.
BITMAPS = 1024


def keep_possible(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``ids``.

    Every row that has a partner stays.  Ids set bits in a table of fixed
    size, which is broadcast, so texts without a partner are not shuffled for
    the join that follows.  With very many ids the table fills up and fewer
    rows are left out.  That join should be an inner one: Spark moves a semi
    join below this filter, and then shuffles every row.
    """
    value = F.xxhash64(column)
    bitmap = F.pmod(F.shiftright(value, 20), F.lit(BITMAPS))
    position = F.pmod(value, F.lit(1 << 15))
    bits = ids.groupBy(bitmap.alias("__bitmap")).agg(F.bitmap_construct_agg(position).alias("__bits"))
    place = F.shiftright("__position", 3).cast("int") + 1
    byte = F.conv(F.hex(F.substring("__bits", place, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumns({"__bitmap": bitmap, "__position": position})
        .join(F.broadcast(bits), "__bitmap")
        .withColumn("__byte", byte)
        .filter("shiftright(__byte, cast(__position % 8 as int)) & 1 = 1")
        .select(*rows.columns)
    )
