"""Session settings for running the jobs.

On a cluster the session comes from the platform; :func:`local_session` is
for development, tests and single-machine runs.  Adaptive execution is on so
that shuffle partitions are coalesced or split at run time, small join sides
are broadcast only once their measured size is known, and skewed join
partitions are split.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark remove checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def local_session(app: str = "almacen", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local-mode session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder for data between stages, which every machine of the cluster must see.

    It is the session's ``spark.checkpoint.dir``; only where the session
    names none, one under the warehouse folder is used.
    """
    from almacen.sources.fs import join
    from almacen.sources.writers import warehouse_dir

    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or join(warehouse_dir(spark), "_checkpoints")
    )


def checkpoint_lineage(df):
    """Materialise ``df`` in the shared folder and cut its lineage.

    Used where several branches of a plan must see exactly the same rows
    (range ids assigned once) and by iterative jobs so each round's plan
    stays short.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` as Parquet to a new folder in the shared folder and read it again.

    Like a checkpoint it cuts the lineage and survives lost executors, and
    later reads can skip columns.
    """
    import uuid

    from almacen.sources.fs import join

    spark = df.sparkSession
    path = join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
