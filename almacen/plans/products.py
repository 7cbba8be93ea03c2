"""Product and category analytics.

The best-selling product holds a large share of all lines, so every
per-product figure is an aggregation (partial aggregation collapses the hot
product map-side) rather than a join keyed by product on raw lines.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.operators.keys import prefix_sum
from almacen.session import checkpoint_lineage
from almacen.plans.orders import VALID_LINES_SQL, valid_lines
from almacen.sources.catalog import RawCatalog


def _valid_product_sales(raw: RawCatalog, *group: str) -> DataFrame:
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"])
    return lines.groupBy("product_id", *group).agg(F.sum("line_total").alias("valid_sales"))


def top_products_monthly(raw: RawCatalog, top: int = 10) -> DataFrame:
    """The ``top`` best-selling products of each month by valid sales, ties at the cut kept.

    The rank window is partitioned by month over one row per product and
    month, so its partitions are bounded by the catalogue size.
    """
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"]).where(F.col("year_month").isNotNull())
    monthly = lines.groupBy("year_month", "product_id").agg(F.sum("line_total").alias("valid_sales"))
    rank = F.rank().over(Window.partitionBy("year_month").orderBy(F.col("valid_sales").desc_nulls_last()))
    ranked = monthly.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
    return ranked.select("year_month", "product_id", F.col("valid_sales").cast("decimal(38,2)").alias("valid_sales"), "rank")


TOP_PRODUCTS_MONTHLY_SQL = f"""
WITH {VALID_LINES_SQL},
m AS (SELECT year_month, product_id, SUM(line_total) AS s FROM valid_lines WHERE year_month IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY year_month ORDER BY s DESC NULLS LAST) AS INTEGER) AS rank FROM m)
SELECT year_month, product_id, CAST(s AS DECIMAL(38,2)) AS valid_sales, rank FROM r WHERE rank <= 10"""


def product_pareto(raw: RawCatalog) -> DataFrame:
    """ABC classes of products by cumulative share of all positive valid sales.

    The running total runs over products ordered by sales descending and id
    ascending, computed range by range (:func:`prefix_sum`), never in one task.
    """
    sales = _valid_product_sales(raw).where(F.col("valid_sales") > 0)
    order = [F.col("valid_sales").desc(), F.col("product_id").asc()]
    running = prefix_sum(sales, order, "valid_sales", "cum_sales", inclusive=True, total="all_sales")
    share = F.col("valid_sales").cast("double") / F.col("all_sales").cast("double")
    cumulative = F.col("cum_sales").cast("double") / F.col("all_sales").cast("double")
    abc = F.when(F.col("cumulative_share") <= 0.8, "A").when(F.col("cumulative_share") <= 0.95, "B").otherwise("C")
    return (
        running.select(
            "product_id",
            F.col("valid_sales").cast("decimal(38,2)").alias("valid_sales"),
            share.alias("share"),
            cumulative.alias("cumulative_share"),
        )
        .withColumn("abc_class", abc)
    )


PRODUCT_PARETO_SQL = f"""
WITH {VALID_LINES_SQL},
p AS (SELECT product_id, SUM(line_total) AS s FROM valid_lines GROUP BY product_id HAVING SUM(line_total) > 0),
c AS (SELECT product_id, s, CAST(s AS DOUBLE) / CAST(SUM(s) OVER () AS DOUBLE) AS share,
             CAST(SUM(s) OVER (ORDER BY s DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
             / CAST(SUM(s) OVER () AS DOUBLE) AS cumulative_share FROM p)
SELECT product_id, CAST(s AS DECIMAL(38,2)) AS valid_sales, share, cumulative_share,
       CASE WHEN cumulative_share <= 0.8 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c"""


def price_realization(raw: RawCatalog) -> DataFrame:
    """Realised selling price against list price per product, and the discount share."""
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"]).where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & (F.col("quantity") > 0)
    )
    gross = F.col("quantity") * F.col("unit_price")
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(gross).alias("gross"),
        F.sum("discount_amount").alias("discounts"),
    )
    list_prices = raw["product"].where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max("list_price").alias("list_price")
    )
    avg_price = F.try_divide(F.col("gross").cast("double"), F.col("units").cast("double"))
    joined = per_product.join(list_prices, "product_id", "left")
    return joined.select(
        "product_id",
        F.col("units").cast("decimal(38,3)").alias("units"),
        avg_price.alias("avg_unit_price"),
        "list_price",
        F.when(F.col("list_price") != 0, avg_price / F.col("list_price").cast("double")).alias("realization"),
        F.try_divide(F.col("discounts").cast("double"), F.col("gross").cast("double")).alias("discount_share"),
    )


PRICE_REALIZATION_SQL = f"""
WITH {VALID_LINES_SQL},
p AS (SELECT product_id, SUM(quantity) AS u, SUM(quantity * unit_price) AS g, SUM(discount_amount) AS d
      FROM valid_lines WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0 GROUP BY product_id),
lp AS (SELECT product_id, MAX(list_price) AS list_price FROM product WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, CAST(u AS DECIMAL(38,3)) AS units,
       CASE WHEN u = 0 THEN NULL ELSE CAST(g AS DOUBLE) / CAST(u AS DOUBLE) END AS avg_unit_price, lp.list_price,
       CASE WHEN lp.list_price IS NULL OR lp.list_price = 0 OR u = 0 THEN NULL
            ELSE (CAST(g AS DOUBLE) / CAST(u AS DOUBLE)) / CAST(lp.list_price AS DOUBLE) END AS realization,
       CASE WHEN g = 0 THEN NULL ELSE CAST(d AS DOUBLE) / CAST(g AS DOUBLE) END AS discount_share
FROM p LEFT JOIN lp USING (product_id)"""


def inactive_product_sales(raw: RawCatalog) -> DataFrame:
    """Valid units, sales and last sale day of products the catalogue marks inactive."""
    inactive = raw["product"].where(F.col("status") == "I").select("product_id").distinct()
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"]).join(inactive, "product_id", "left_semi")
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("decimal(38,3)").alias("valid_units"),
        F.sum("line_total").cast("decimal(38,2)").alias("valid_sales"),
        F.max("order_day").alias("last_sale_date"),
    )


INACTIVE_PRODUCT_SALES_SQL = f"""
WITH {VALID_LINES_SQL}
SELECT product_id, CAST(SUM(quantity) AS DECIMAL(38,3)) AS valid_units, CAST(SUM(line_total) AS DECIMAL(38,2)) AS valid_sales,
       MAX(order_day) AS last_sale_date
FROM valid_lines WHERE product_id IN (SELECT product_id FROM product WHERE status = 'I')
GROUP BY product_id"""


def market_basket_pairs(raw: RawCatalog, min_orders: int = 10) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` valid orders.

    A pair can only reach ``min_orders`` if both products do, so baskets are
    first reduced to frequent products (the a-priori rule) before the
    self-join on ``order_id`` builds pairs.  An order with very many lines
    makes a skewed join partition, which adaptive execution splits.
    """
    baskets = valid_lines(raw["sales_order"], raw["sales_order_item"]).select("order_id", "product_id").distinct()
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = counts.where(F.col("baskets") >= min_orders)
    items = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_orders)
    )
    n = F.lit(baskets.select("order_id").distinct().count()).cast("double")
    ca = frequent.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("baskets_a"))
    cb = frequent.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("baskets_b"))
    support = F.col("together") / n
    return (
        pairs.join(ca, "product_a").join(cb, "product_b")
        .select(
            "product_a",
            "product_b",
            "together",
            support.alias("support"),
            (F.col("together") / F.col("baskets_a")).alias("confidence"),
            (support / ((F.col("baskets_a") / n) * (F.col("baskets_b") / n))).alias("lift"),
        )
    )


MARKET_BASKET_PAIRS_SQL = f"""
WITH {VALID_LINES_SQL},
b AS (SELECT DISTINCT order_id, product_id FROM valid_lines),
n AS (SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS n FROM b),
c AS (SELECT product_id, COUNT(*) AS k FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 10)
SELECT product_a, product_b, together, together / n.n AS support, CAST(together AS DOUBLE) / ca.k AS confidence,
       (together / n.n) / ((ca.k / n.n) * (cb.k / n.n)) AS lift
FROM p, n, c ca, c cb WHERE ca.product_id = p.product_a AND cb.product_id = p.product_b"""


# -- category tree -------------------------------------------------------------

def category_paths(raw: RawCatalog) -> DataFrame:
    """Each category's root, depth and id path, flagging dangling parents and cycles.

    The walk moves every category one step up per iteration by joining its
    current top with the parent table, until no walk is active; the number
    of iterations is the depth of the deepest chain.  Every few iterations
    the state is checkpointed to the session's checkpoint folder so the
    lineage stays short.
    """
    cats = raw["product_category"].where(F.col("category_id").isNotNull())
    parents = cats.groupBy("category_id").agg(F.min("parent_id").alias("parent_id"))
    known = parents.select(F.col("category_id").alias("next_id"), F.lit(True).alias("next_known"))
    state = parents.select(
        "category_id",
        F.col("category_id").alias("top"),
        F.col("parent_id").alias("next_id"),
        F.array(F.col("category_id")).alias("path"),
        F.lit(False).alias("broken"),
        F.col("parent_id").isNull().alias("done"),
    )
    step_parent = parents.select(F.col("category_id").alias("next_id"), F.col("parent_id").alias("next_parent"))
    for i in itertools.count(1):
        active = state.where(~F.col("done"))
        if active.isEmpty():
            break
        moved = active.join(known, "next_id", "left").join(step_parent, "next_id", "left")
        dangling = moved["next_known"].isNull()
        cycle = F.array_contains(F.col("path"), F.col("next_id"))
        stop_broken = dangling | cycle
        advanced = moved.select(
            "category_id",
            F.when(stop_broken, F.col("top")).otherwise(F.col("next_id")).alias("top"),
            F.when(stop_broken, F.lit(None)).otherwise(F.col("next_parent")).alias("next_id"),
            F.when(stop_broken, F.col("path")).otherwise(F.concat(F.array(F.col("next_id")), F.col("path"))).alias("path"),
            stop_broken.alias("broken"),
            (stop_broken | F.col("next_parent").isNull()).alias("done"),
        )
        state = state.where(F.col("done")).unionByName(advanced)
        if i % 4 == 0:
            state = checkpoint_lineage(state)
    return state.select(
        "category_id",
        F.col("top").alias("root_id"),
        (F.size("path") - 1).cast("int").alias("depth"),
        F.array_join(F.col("path").cast("array<string>"), "/").alias("path"),
        "broken",
    )


CATEGORY_PATHS_SQL = """
WITH RECURSIVE c AS (SELECT category_id, MIN(parent_id) AS parent_id FROM product_category
                     WHERE category_id IS NOT NULL GROUP BY category_id),
w(category_id, top, next_id, path, broken, done) AS (
  SELECT category_id, category_id, parent_id, [category_id], false, parent_id IS NULL FROM c
  UNION ALL
  SELECT w.category_id,
         CASE WHEN p.category_id IS NULL OR list_contains(w.path, w.next_id) THEN w.top ELSE w.next_id END,
         CASE WHEN p.category_id IS NULL OR list_contains(w.path, w.next_id) THEN NULL ELSE p.parent_id END,
         CASE WHEN p.category_id IS NULL OR list_contains(w.path, w.next_id) THEN w.path ELSE list_prepend(w.next_id, w.path) END,
         p.category_id IS NULL OR list_contains(w.path, w.next_id),
         p.category_id IS NULL OR list_contains(w.path, w.next_id) OR p.parent_id IS NULL
  FROM w LEFT JOIN c p ON p.category_id = w.next_id
  WHERE NOT w.done)
SELECT category_id, top AS root_id, CAST(len(path) - 1 AS INTEGER) AS depth,
       array_to_string(path, '/') AS path, broken
FROM w WHERE done"""


def category_rollup_sales(raw: RawCatalog) -> DataFrame:
    """Each category's own valid sales and those of its whole subtree.

    Every category's own sales are added to each category on its path to
    the root (each at most once, so cycles count a category once).
    """
    product_cat = raw["product"].where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("category_id").alias("category_id")
    )
    sales = _valid_product_sales(raw).join(product_cat, "product_id", "inner")
    own = sales.groupBy("category_id").agg(F.sum("valid_sales").alias("own"))
    paths = category_paths(raw).select("category_id", F.split("path", "/").alias("ids"))
    with_own = paths.join(own, "category_id", "left")
    spread = with_own.select(F.explode("ids").alias("ancestor"), "own").withColumn(
        "ancestor", F.col("ancestor").cast("bigint")
    )
    subtree = spread.groupBy("ancestor").agg(F.sum("own").alias("subtree")).withColumnRenamed("ancestor", "category_id")
    zero = F.lit(0).cast("decimal(38,2)")
    return (
        paths.select("category_id")
        .join(own, "category_id", "left")
        .join(subtree, "category_id", "left")
        .select(
            "category_id",
            F.coalesce(F.col("own").cast("decimal(38,2)"), zero).alias("own_sales"),
            F.coalesce(F.col("subtree").cast("decimal(38,2)"), zero).alias("subtree_sales"),
        )
    )


CATEGORY_ROLLUP_SALES_SQL = f"""
WITH RECURSIVE {VALID_LINES_SQL[1:]},
c AS (SELECT category_id, MIN(parent_id) AS parent_id FROM product_category WHERE category_id IS NOT NULL GROUP BY category_id),
w(category_id, top, next_id, path, done) AS (
  SELECT category_id, category_id, parent_id, [category_id], parent_id IS NULL FROM c
  UNION ALL
  SELECT w.category_id,
         CASE WHEN p.category_id IS NULL OR list_contains(w.path, w.next_id) THEN w.top ELSE w.next_id END,
         CASE WHEN p.category_id IS NULL OR list_contains(w.path, w.next_id) THEN NULL ELSE p.parent_id END,
         CASE WHEN p.category_id IS NULL OR list_contains(w.path, w.next_id) THEN w.path ELSE list_prepend(w.next_id, w.path) END,
         p.category_id IS NULL OR list_contains(w.path, w.next_id) OR p.parent_id IS NULL
  FROM w LEFT JOIN c p ON p.category_id = w.next_id WHERE NOT w.done),
paths AS (SELECT category_id, path FROM w WHERE done),
pc AS (SELECT product_id, MIN(category_id) AS category_id FROM product WHERE product_id IS NOT NULL GROUP BY product_id),
own AS (SELECT pc.category_id, SUM(v.line_total) AS s FROM valid_lines v JOIN pc USING (product_id) GROUP BY pc.category_id),
spread AS (SELECT unnest(paths.path) AS ancestor, own.s FROM paths LEFT JOIN own USING (category_id)),
sub AS (SELECT ancestor, SUM(s) AS s FROM spread GROUP BY ancestor)
SELECT paths.category_id, CAST(COALESCE(own.s, 0) AS DECIMAL(38,2)) AS own_sales,
       CAST(COALESCE(sub.s, 0) AS DECIMAL(38,2)) AS subtree_sales
FROM paths LEFT JOIN own USING (category_id) LEFT JOIN sub ON sub.ancestor = paths.category_id"""
