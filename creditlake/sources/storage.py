"""Where jobs write, and how layers are stored and reread.

Layers are Parquet datasets. A job called with an output path replaces what the
path held. Without one it writes to a new folder under one root taken from the
session, which no later run changes, so results stay readable:

1. ``creditlake.output.dir`` when the session sets it;
2. otherwise ``<spark.sql.warehouse.dir>/creditlake``, the shared warehouse the
   cluster already uses for managed tables.

The folder is ``<root>/<job>/<input tag>/<run>``, where the tag is derived from
the input folder and runs sort by their start.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "creditlake.output.dir"


def output_root(spark: SparkSession) -> str:
    """The root folder jobs write under when not given a path."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/creditlake"


def input_tag(source: str) -> str:
    """A short, stable folder name for an input location."""
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", os.path.basename(source.rstrip("/"))) or "input"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """The folder that holds all runs of a job over an input location."""
    return f"{output_root(spark)}/{job}/{input_tag(source)}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for one run of a job over an input location."""
    return f"{job_root(spark, job, source)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def runs(spark: SparkSession, root: str) -> list[str]:
    """The run folders under ``root``, latest first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [f"{root}/{name}" for name in sorted((s.getPath().getName() for s in fs.listStatus(hpath)), reverse=True)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_layer(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Store a DataFrame as Parquet, replacing whatever the location held.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so a rerun for some batches leaves the others.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(location)


def write_run(df: DataFrame, location: str) -> str:
    """Add ``df`` to the runs stored under ``location`` and return the folder of its own run."""
    run = f"{location}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(run)
    return run


def latest_rows(spark: SparkSession, location: str, key: str) -> DataFrame:
    """For each value of ``key`` its rows from the latest run that has any: a run replaces earlier ones."""
    stored = read_layer(spark, location)
    latest = stored.groupBy(key).agg(F.max("run").alias("run"))
    return stored.join(latest, [key, "run"], "left_semi").drop("run")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    A folder named only in the session's ``spark.checkpoint.dir`` setting is
    handed to the context, so ``checkpoint()`` writes where the cluster says.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
    return named


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, when several actions will read it.

    Uses a reliable ``checkpoint()`` into the session's checkpoint folder, which
    survives the loss of executors. Without a configured folder the rows are
    persisted instead, and recomputed where an executor is lost.
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    return df.checkpoint(eager=True)


def read_layer(spark: SparkSession, location: str) -> DataFrame:
    """Load a stored layer; a missing location raises instead of returning nothing."""
    if not path_exists(spark, location):
        raise FileNotFoundError(f"layer not found: {location}")
    return spark.read.parquet(location)


def write_layers(tables: dict[str, DataFrame], parallel: int = 4) -> None:
    """Write several independent tables, submitting up to ``parallel`` jobs at once.

    Small result tables leave most of the cluster idle when written one by
    one; Spark runs jobs submitted from different threads side by side. The
    first failure is raised once all writes have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_layer, df, location) for location, df in tables.items()]
    for future in futures:
        future.result()


def sink(df: DataFrame, location: str) -> DataFrame:
    """Write a layer, reread it and report ``(rows_written, location)``.

    The count comes from the stored files (Parquet footers), so it confirms what
    actually landed rather than what was meant to.
    """
    spark = df.sparkSession
    write_layer(df, location)
    written = read_layer(spark, location).count()
    return spark.createDataFrame(
        [(int(written), location)], "rows_written bigint, location string"
    )
