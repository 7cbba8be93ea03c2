"""Products for each customer, learned from what all customers bought.

Purchases are implicit feedback: the more orders of a customer hold a product,
the surer it is that they like it.  A matrix factorisation (alternating least
squares) gives customers and products factors whose product ranks what they
have not bought yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.operators.columns import status_in_set
from almacen.operators.keys import dense_key
from almacen.plans.orders import valid_lines
from almacen.session import stored
from almacen.sources.catalog import RawCatalog

PER_CUSTOMER = 10
CUSTOMERS_PER_TASK = 1 << 17
#: Customers whose scores for a batch of products are in memory at once.
SCORED_AT_ONCE = 1 << 8
PARTLY_RANKED = 1 << 10
NO_PRODUCT = np.iinfo(np.int32).max


def purchases(raw: RawCatalog) -> DataFrame:
    """``customer_id``, ``product_id`` and the number of valid ``orders``, for products in the catalogue that are not inactive."""
    sold = raw["product"].groupBy("product_id").agg(F.max(status_in_set(F.col("status"), ("I",)).cast("int")).alias("inactive"))
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"]).filter("customer_id is not null")
    counted = lines.groupBy("customer_id", "product_id").agg(F.count_distinct("order_id").alias("orders"))
    return counted.join(sold.filter("coalesce(inactive, 0) = 0").select("product_id"), "product_id")


class _Best:
    """The best products so far for some customers, who are numbered by their row in ``factors``."""

    def __init__(self, customers: pa.Table, limit: int):
        self.ids, self.factors, self.limit = customers["customer"].to_numpy(), _matrix(customers["factors"]), limit
        self.norms = np.linalg.norm(self.factors, axis=1)
        bought = customers["bought"].combine_chunks()
        self.products = np.full((len(self.ids), limit), NO_PRODUCT, dtype=np.int32)
        self.scores = np.full((len(self.ids), limit), -np.inf, dtype=np.float32)
        self.owner, self.bought = np.repeat(np.arange(len(self.ids)), pc.list_value_length(bought)), bought.flatten().to_numpy()

    def see(self, products: np.ndarray, factors: np.ndarray) -> None:
        """Score more products, given in the order of their ids."""
        at = np.minimum(np.searchsorted(products, self.bought), len(products) - 1)
        held = np.flatnonzero(products[at] == self.bought)
        # No score exceeds the product of both lengths, so most customers need not look at short factors.
        most = self.norms * np.linalg.norm(factors, axis=1).max() * 1.0001
        rows = np.flatnonzero(most >= self.scores[:, -1])
        for first in range(0, len(rows), SCORED_AT_ONCE):
            some = rows[first : first + SCORED_AT_ONCE]
            scores = self.factors[some] @ factors.T
            own = held[slice(*np.searchsorted(self.owner[held], [some[0], some[-1] + 1]))]
            place = np.minimum(np.searchsorted(some, self.owner[own]), len(some) - 1)
            own, place = own[some[place] == self.owner[own]], place[some[place] == self.owner[own]]
            scores[place, at[own]] = -np.inf
            least = self.scores[some, -1]
            if len(products) > self.limit and np.isneginf(least).any():
                # The best of a part of the products already rule most others out.
                part = scores[:, : max(2 * self.limit, PARTLY_RANKED)]
                least = np.maximum(least, np.partition(part, -self.limit, axis=1)[:, -self.limit])
            found = np.flatnonzero(scores >= least[:, None])
            found = found[scores.ravel()[found] > -np.inf]
            row, column = np.divmod(found, len(products))
            self._merge(some, row, products[column], scores.ravel()[found])

    def _merge(self, some: np.ndarray, row: np.ndarray, product: np.ndarray, score: np.ndarray) -> None:
        changed = np.unique(row)
        row = np.concatenate([np.repeat(changed, self.limit), row])
        product = np.concatenate([self.products[some[changed]].ravel(), product])
        score = np.concatenate([self.scores[some[changed]].ravel(), score])
        order = np.lexsort((product, -score, row))
        begin = np.searchsorted(row[order], changed)
        best = order[begin[:, None] + np.arange(self.limit)]
        self.products[some[changed]], self.scores[some[changed]] = product[best], score[best]

    def result(self) -> pa.RecordBatch:
        row, position = np.nonzero(self.products != NO_PRODUCT)
        columns = self.ids[row], self.products[row, position], (position + 1).astype(np.int32), self.scores[row, position]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["customer", "product", "position", "score"])


def _matrix(factors: pa.ChunkedArray) -> np.ndarray:
    return factors.combine_chunks().flatten().to_numpy().reshape(len(factors), -1)


def _rank_products(limit: int):
    """The best products for the customers of a task; the customers come first, then all products pass by."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        customers, best = [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            customers.append(table.filter(pc.is_valid(table["customer"])))
            products = table.filter(pc.is_valid(table["product"])).sort_by("product")
            if len(products):
                best = best or _Best(pa.concat_tables(customers), limit)
                best.see(products["product"].to_numpy(), _matrix(products["factors"]))
        if best:
            yield best.result()

    return rank


def _top_unbought(model: ALSModel, bought: DataFrame, limit: int) -> DataFrame:
    """``customer``, ``product``, ``position`` and ``score`` of the best ``limit`` products that each customer has not bought.

    Every customer is scored against every product.  Each task holds some of
    the customers, and the products pass by in batches, those with the longest
    factors first; so its memory depends on neither number.
    """
    spark = bought.sparkSession
    held = bought.groupBy("customer").agg(F.collect_set("product").alias("bought"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-held.count() // CUSTOMERS_PER_TASK))
    customers = model.userFactors.withColumnsRenamed({"id": "customer", "features": "factors"}).join(held, "customer").select(
        (F.col("customer") % tasks).alias("task"), F.lit(None).cast("double").alias("length"), "customer", F.lit(None).cast("int").alias("product"), "factors", "bought"
    )
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    products = model.itemFactors.select(
        F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), length.alias("length"), F.lit(None).cast("int").alias("customer"),
        F.col("id").alias("product"), F.col("features").alias("factors"), F.lit(None).cast("array<int>").alias("bought"),
    )
    dealt = customers.unionByName(products).repartitionById(tasks, "task").sortWithinPartitions(F.col("length").desc_nulls_first())
    return dealt.drop("task", "length").mapInArrow(_rank_products(limit), "customer int, product int, position int, score float")


def recommend(bought: DataFrame, limit: int = PER_CUSTOMER, rank: int = 16, seed: int = 7) -> DataFrame:
    """The best products for every customer in ``bought``, as ``customer_id``, ``product_id``, ``position`` and ``score``.

    ``bought`` has one row per ``customer_id`` and ``product_id`` with the
    number of ``orders``.  A customer who bought nearly everything gets fewer
    than ``limit`` products; without any purchase the result is empty.
    """
    bought = stored(bought, "purchases")
    if bought.isEmpty():
        return bought.sparkSession.createDataFrame([], "customer_id bigint, product_id bigint, position int, score double")
    # The learner takes 32-bit ids.
    numbers = {
        name: stored(dense_key(bought.select(f"{name}_id").distinct(), name, [f"{name}_id"]).withColumn(name, F.col(name).cast("int")), name)
        for name in ("customer", "product")
    }
    numbered = stored(
        bought.join(numbers["customer"], "customer_id").join(numbers["product"], "product_id").select("customer", "product", "orders"),
        "numbered-purchases",
    )
    learner = ALS(
        rank=rank, maxIter=10, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=seed,
        userCol="customer", itemCol="product", ratingCol="orders",
    )
    top = _top_unbought(learner.fit(numbered), numbered.select("customer", "product"), limit)
    return top.join(numbers["customer"], "customer").join(numbers["product"], "product").select(
        "customer_id", "product_id", "position", F.col("score").cast("double").alias("score")
    )


def product_recommendations(raw: RawCatalog, limit: int = PER_CUSTOMER) -> DataFrame:
    """Up to ``limit`` products for each customer with valid orders that they have not bought, best first."""
    names = raw["product"].groupBy("product_id").agg(F.min("name").alias("product_name"))
    return recommend(purchases(raw), limit).join(names, "product_id").select(
        "customer_id", "position", "product_id", "product_name", "score"
    )
