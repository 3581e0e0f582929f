"""Micro-batch plumbing: run a table operation on each batch of a stream and keep the
results in a table partitioned by batch, so that a retried batch overwrites its own
partition instead of adding a second copy."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loom.session import is_directory

AVAILABLE_NOW = {"availableNow": True}


def write_batch_partition(result: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one batch's result as partition ``batch_id=<id>`` of ``out_dir``,
    replacing that partition only."""
    (
        result.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(out_dir)
    )


def per_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Apply ``fn`` to every micro-batch alone (nothing carries over) and store each
    batch's result in its own partition of ``out_dir``.

    The checkpoint records which input was read by which batch, so a restart resumes
    after the last committed batch and a replayed batch rewrites the same partition.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(fn(batch), out_dir, batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Read every batch partition written by :func:`per_batch`; ``schema`` is a DDL
    string of the result columns, used when no batch has written anything yet."""
    if not is_directory(spark, out_dir):
        return spark.createDataFrame([], schema)
    # With the schema given, a run whose batches were all empty reads as an empty table.
    return spark.read.schema(schema).parquet(out_dir)
