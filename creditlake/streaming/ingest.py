"""Incremental bronze ingest of raw loan CSV files as they land.

A Structured Streaming query reads the landing folder as text (new files only,
oldest first), checks each file's header, parses each line against the fixed loan schema with the same
rules as the batch reader (header and blank lines are not data, bad fields are
null), adds the file's name and appends the rows to a Parquet bronze table.

Exactly once: the source records which files each micro-batch took and the
file sink commits each batch's files in its own log, both in the checkpoint
and sink folders. After a stop at any point, a restart with the same
checkpoint replays an uncommitted batch and skips committed files, so no file
is read twice and none is skipped; readers of the table see committed batches
only. Run it continuously, or with ``available_now`` to take what has landed
and stop (a scheduled incremental job).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditlake.schema import RAW_SCHEMA
from creditlake.sources.csv_text import parse_lines


def with_checked_headers(header: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that passes on lines with their file and refuses a file whose first line is not ``header``.

    The rows are those of one task: the lines of each of its files, or parts of files, in order.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            files = batch.column("file_name").dictionary_encode()
            codes = files.indices.to_numpy()
            for at in np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(batch) else ():
                name, line = files[at].as_py(), batch.column("line")[at].as_py()
                if name != last and batch.column("block")[at].as_py() == 0 and line.rstrip("\r") != header:
                    raise ValueError(f"unexpected header in {name}: {line}")
                last = name
            yield batch.select(["line", "file_name"])

    return check


def landed_rows(
    spark: SparkSession, landing_dir: str, schema: T.StructType = RAW_SCHEMA, files_per_trigger: int = 100
) -> DataFrame:
    """Streaming rows of the files under ``landing_dir``, with each file's path as ``file_name`` first.

    A large file is split over several tasks. One whose first line does not name the schema's
    columns in order stops the ingest.
    """
    header = ",".join(schema.fieldNames())
    lines = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing_dir)
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"))
    )
    checked = lines.mapInArrow(with_checked_headers(header), "line string, file_name string")
    return parse_lines(checked, schema, line_col="line", line_no_col=None, keep=["file_name"], header=header)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    schema: T.StructType = RAW_SCHEMA,
    files_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the append-only ingest from ``landing_dir`` into ``bronze_dir``."""
    rows = landed_rows(spark, landing_dir, schema, files_per_trigger)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(bronze_dir)


def ingest_available(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    schema: T.StructType = RAW_SCHEMA,
) -> DataFrame:
    """Ingest every file landed since the last run, then return the whole bronze table."""
    query = start_ingest(spark, landing_dir, bronze_dir, checkpoint_dir, schema)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest failed: {query.exception()}")
    return spark.read.parquet(bronze_dir)
