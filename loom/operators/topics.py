"""Operators on topic records: ``key, value, topic, partition, offset, timestamp``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.audit import decode_utf8
from loom.session import checkpoint_root

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id (topic, partition, offset): redelivered copies are identical
    in every column, so any copy stands for the record."""
    return records.dropDuplicates(RECORD_ID)


def record_values(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Payload lines of a topic: ``partition, offset, line, ts`` (plus ``topic``).

    Records without a payload give no row. Narrow columns are projected before the
    de-duplication shuffle so that it moves ids and lines, not record metadata.
    """
    out = records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", decode_utf8(F.col("value")).alias("line"), F.col("timestamp").alias("ts")
    )
    return out.dropDuplicates(RECORD_ID) if dedup else out


def dedup_with_copies(records: DataFrame) -> DataFrame:
    """One row per record id with the number of copies seen; copies sum to the input."""
    return records.groupBy(*RECORD_ID).agg(
        F.any_value("timestamp").alias("timestamp"),
        F.any_value("value").alias("value"),
        F.count(F.lit(1)).alias("copies"),
    ).select("topic", "partition", "offset", "timestamp", "value", "copies")


def out_of_order_flags(records: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Flag records whose timestamp is earlier than the largest timestamp among lower
    offsets of the same topic partition.

    A running maximum over a whole topic partition would put that partition in one
    task, so offsets are cut into chunks of ``chunk``: the maximum of each chunk is
    computed by an aggregate, carried forward over the (far fewer) chunks, and the
    running maximum inside a chunk starts from it. Input: distinct records with
    ``topic, partition, offset, timestamp``.
    """
    keyed = records.withColumn("_chunk", F.floor(F.col("offset") / chunk))
    per_chunk = keyed.groupBy("topic", "partition", "_chunk").agg(F.max("timestamp").alias("_chunk_max"))
    before = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(
        "topic", "partition", "_chunk", F.max("_chunk_max").over(before).alias("_carry")
    )
    inside = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = keyed.join(carried, ["topic", "partition", "_chunk"], "left").withColumn(
        "_prior_max", F.greatest(F.max("timestamp").over(inside), F.col("_carry"))
    )
    return flagged.withColumn(
        "out_of_order", F.coalesce(F.col("timestamp") < F.col("_prior_max"), F.lit(False))
    ).drop("_chunk", "_carry", "_prior_max")


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range and gaps, null payloads, timestamp
    range and out-of-order records, over distinct records.

    Payloads are reduced to a null flag before the de-duplication shuffle, so it moves
    ids, times and flags only. Its result is checkpointed, since the disorder test needs
    it twice and the topic should be read once."""
    checkpoint_root(records.sparkSession)
    narrow = records.select(
        "topic", "partition", "offset", "timestamp", F.col("value").isNull().alias("_null_value")
    ).dropDuplicates(RECORD_ID).checkpoint()
    flagged = out_of_order_flags(narrow)
    return (
        flagged.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count_if(F.col("_null_value")).alias("null_values"),
            F.min("timestamp").alias("min_ts"),
            F.max("timestamp").alias("max_ts"),
            F.count_if(F.col("out_of_order")).alias("out_of_order"),
        )
        .withColumn("missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
        .select(
            "topic", "partition", "records", "min_offset", "max_offset", "missing_offsets",
            "null_values", "min_ts", "max_ts", "out_of_order",
        )
    )


def start_offsets(records: DataFrame, since) -> DataFrame:
    """Per topic partition, where a subscriber that started at ``since`` would begin: at
    the first record (in offset order) stamped at or after ``since``, or, in a partition
    that has been quiet since, right behind its last record."""
    recent = F.when(F.col("timestamp") >= F.lit(since).cast("timestamp"), F.col("offset"))
    start = F.coalesce(F.min(recent), F.max("offset") + 1)
    return records.groupBy("topic", "partition").agg(start.alias("start_offset"))
