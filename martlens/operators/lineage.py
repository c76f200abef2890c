"""Reliable checkpoints: cut lineage and freeze intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When a single-machine session has none, a folder under its warehouse directory is used and
    registered for this session only.  On a cluster, executors may not share that folder, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        root = configured
    elif sc.getCheckpointDir() is not None:
        root = sc.getCheckpointDir()
    elif not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_table(df: DataFrame, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` once and read it back.

    Like a checkpoint it cuts lineage and survives lost executors.  Spark also learns its true size
    from the files: a checkpoint keeps the size estimated for its plan, which grows without bound when joins
    are repeated, while this table is broadcast exactly if it is small.  Tables with long rows
    name the number of rows that readers may load at once.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
