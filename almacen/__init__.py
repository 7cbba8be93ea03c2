"""almacen: a Spark-native retail warehouse.

The package turns raw operational retail tables (orders, order lines,
customers, products, stores, addresses, payments, shipments and survey
answers) into a star-schema warehouse, a wide sales table for BI tools, and
a set of analytical, data-quality and streaming jobs on top of them.

Layout:

* ``almacen.sources``   -- declared raw schemas, catalog reading, writers.
* ``almacen.functions`` -- column expressions: parsing, dates, text keys.
* ``almacen.operators`` -- generic DataFrame operators (projections, joins,
  dense keys, distributed ranks, graph walks).
* ``almacen.plans``     -- the warehouse model and the analytical queries.
* ``almacen.streaming`` -- Structured Streaming jobs over arriving rows.
* ``almacen.jobs``      -- one callable per job, taking ``(spark, raw_dir)``.
"""

__version__ = "0.1.0"
