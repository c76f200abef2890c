"""A "replace the row" sink for streaming aggregations, and the state that goes with it.

Each micro-batch of an update-mode aggregation carries the new values of the groups it touched.
``foreachBatch`` merges them with the result so far and writes the merged table as a new version, so
the latest version holds one row per group.  A batch that is replayed after a failure starts from the
version before it and writes the same rows again.

A file stream remembers which files it has read by their paths.  If a file was replaced or removed since
the last run, its old rows are part of the state and cannot be taken back, so the job starts anew: state and
result then go to a new generation of the job's folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators.lineage import checkpoint_root

FILES = "path string, size bigint, modified bigint"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Sorted numbers n of the finished folders ``<folder>/<prefix><n>``."""
    fs, path = _file_system(spark, folder)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(name[len(prefix) :]) for name in names if name.startswith(prefix))


def source_files(spark: SparkSession, source: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of the data files of a table (one file, or a folder of them)."""
    fs, path = _file_system(spark, source)
    return sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(path)
        if status.isFile() and not status.getPath().getName().startswith(("_", "."))
    )


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder for state and result of one job over one source; a new one if files already read have changed."""
    tag = hashlib.sha256(source.encode("utf-8")).hexdigest()[:16]
    base = f"{checkpoint_root(spark)}/streams/{job}/{tag}"
    now = source_files(spark, source)
    generation = max(_numbered(spark, base, "generation="), default=0)
    runs = _numbered(spark, f"{base}/generation={generation}", "files=")
    if runs:
        read = spark.read.schema(FILES).parquet(f"{base}/generation={generation}/files={runs[-1]}").collect()
        if not {tuple(r) for r in read} <= set(now):
            generation, runs = generation + 1, []
    folder = f"{base}/generation={generation}"
    spark.createDataFrame(now, FILES).write.parquet(f"{folder}/files={max(runs, default=-1) + 1}")
    return folder


def run_to_completion(stream: DataFrame, folder: str, keys: list[str]) -> None:
    """Process everything available now, keeping one row per ``keys`` in the result, then stop."""
    result = f"{folder}/result"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [n for n in _numbered(spark, result, "version=") if n < batch_id]
        rows = batch
        if earlier:
            old = spark.read.schema(batch.schema).parquet(f"{result}/version={earlier[-1]}")
            same = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys]
            rows = old.alias("o").join(batch.alias("n"), same, "left_anti").unionByName(batch)
        rows.write.mode("overwrite").parquet(f"{result}/version={batch_id}")

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The result table: one row per group (none if nothing has arrived yet)."""
    versions = _numbered(spark, f"{folder}/result", "version=")
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/result/version={versions[-1]}")
