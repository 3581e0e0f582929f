"""Stream jobs over a stream of typed lines (``seq, arrived_at, line``).

A line's batch is its arrival time rounded down to 5 seconds. Every job here handles
each micro-batch on its own and stores the result per micro-batch; the reading side
folds micro-batches that share a batch (a late line lands in a later micro-batch but
still counts in the batch of its own arrival time). No job keeps unbounded state
except the running totals, which are state by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loom.functions.text import split_separators
from loom.operators import words as ops
from loom.sources.tables import KeyedTable
from loom.streaming.batches import per_batch, read_batches


def word_count_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Word counts of each batch on their own, one partition per micro-batch."""
    return per_batch(lines, ops.batch_word_counts, out_dir, checkpoint, trigger)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch_start, word, n``: counts folded over micro-batches of the same batch."""
    parts = read_batches(spark, out_dir, "batch_start timestamp, word string, n bigint, batch_id bigint")
    return parts.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))


def line_count_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Lines and empty lines of each batch on their own."""
    return per_batch(lines, ops.batch_line_counts, out_dir, checkpoint, trigger)


def read_line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(spark, out_dir, "batch_start timestamp, lines bigint, empty_lines bigint, batch_id bigint")
    return parts.groupBy("batch_start").agg(F.sum("lines").alias("lines"), F.sum("empty_lines").alias("empty_lines"))


def preview_stream(lines: DataFrame, out_dir: str, checkpoint: str, k: int = 10, trigger=None) -> StreamingQuery:
    """The first ``k`` lines of each batch, emitted as each micro-batch completes."""
    return per_batch(lines, lambda b: ops.batch_preview(b, k), out_dir, checkpoint, trigger)


def read_preview(spark: SparkSession, out_dir: str, k: int = 10) -> DataFrame:
    """Previews re-ranked over micro-batches, for batches that a late line reached."""
    parts = read_batches(spark, out_dir, "batch_start timestamp, rank int, seq bigint, line string, batch_id bigint")
    return ops.first_rows(parts.drop("rank"), "batch_start", [F.col("seq").asc()], k).select(
        "batch_start", "rank", "seq", "line"
    )


def windowed_count_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Word counts over 30-second windows sliding by 5 seconds, per micro-batch."""
    return per_batch(lines, ops.sliding_word_counts, out_dir, checkpoint, trigger)


def read_windowed_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(
        spark, out_dir, "window_start timestamp, window_end timestamp, word string, n bigint, batch_id bigint"
    )
    return parts.groupBy("window_start", "window_end", "word").agg(F.sum("n").alias("n"))


def distinct_word_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """A distinct-word sketch per batch and micro-batch."""
    return per_batch(lines, ops.batch_word_sketches, out_dir, checkpoint, trigger)


def read_distinct_words(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(spark, out_dir, "batch_start timestamp, sketch binary, batch_id bigint")
    return ops.merge_word_sketches(parts)


def latest_totals(rows: DataFrame, group) -> DataFrame:
    """One row per ``group`` (a word): totals only grow, so the largest one is the latest."""
    return rows.groupBy(*group).agg(F.max("n").alias("n"), F.max("last_batch_start").alias("last_batch_start"))


def totals_table(path: str) -> KeyedTable:
    """The table of running word totals at ``path``."""
    return KeyedTable(path, ["word"], latest_totals, "word string, n bigint, last_batch_start timestamp")


def running_totals_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running word totals kept in the checkpointed state store.

    Each micro-batch emits the words whose totals changed (update mode) and merges them
    into the table at ``out_dir``; a replayed micro-batch replaces its own merge, and
    the state restored from the checkpoint never counts a line twice.
    """
    words = ops.with_batch_start(lines).select("batch_start", F.explode(split_separators(F.col("line"))).alias("word"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.max("batch_start").alias("last_batch_start"))
    table = totals_table(out_dir)

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_running_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest total of every word."""
    return totals_table(out_dir).read(spark)


def hourly_count_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Word counts per hour of arrival, one partition per micro-batch."""
    return per_batch(lines, ops.hourly_word_counts, out_dir, checkpoint, trigger)


def read_trending_words(spark: SparkSession, out_dir: str) -> DataFrame:
    """Trending words of every hour; a late line counts in its own hour and corrects the
    baseline of the day after it."""
    parts = read_batches(spark, out_dir, "hour timestamp, word string, n bigint, batch_id bigint")
    return ops.trending_words(parts.groupBy("hour", "word").agg(F.sum("n").alias("n")))
