"""Word splitting and counting over line tables (``seq, arrived_at, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.audit import epoch_floor
from loom.functions.text import split_separators

BATCH_SECONDS = 5


def split_tokens(lines: DataFrame, text_col: str = "line", keep: tuple = ("seq",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` from 0 and ``word``."""
    return lines.select(*keep, F.posexplode(split_separators(F.col(text_col))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_counts(lines: DataFrame, text_col: str = "line", by: tuple = ()) -> DataFrame:
    """Occurrences of every word (case-sensitive, the empty word included), optionally
    per ``by`` columns. Partial aggregation keeps hot words cheap in the shuffle."""
    words = lines.select(*by, F.explode(split_separators(F.col(text_col))).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def with_batch_start(lines: DataFrame, ts: str = "arrived_at", seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch_start``: the arrival time rounded down to a multiple of the batch length."""
    return lines.withColumn("batch_start", epoch_floor(F.col(ts), seconds))


def batch_word_counts(lines: DataFrame) -> DataFrame:
    """Word counts per 5-second batch of arrival time."""
    return word_counts(with_batch_start(lines), by=("batch_start",))


def batch_line_counts(lines: DataFrame) -> DataFrame:
    """Lines and empty lines per 5-second batch."""
    return (
        with_batch_start(lines)
        .groupBy("batch_start")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line") == "").alias("empty_lines"))
    )


def first_rows(rows: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1.

    Written as ``row_number() <= k`` so the optimizer inserts a per-task group limit
    before the shuffle: a hot group sends at most ``k`` rows per task."""
    w = Window.partitionBy(group).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def batch_preview(lines: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` lines by ``seq`` of every 5-second batch."""
    return first_rows(with_batch_start(lines), "batch_start", [F.col("seq").asc()], k).select(
        "batch_start", "rank", "seq", "line"
    )


def top_words(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of every batch, ties by word in code point order."""
    return first_rows(counts, "batch_start", [F.col("n").desc(), F.col("word").asc()], k).select(
        "batch_start", "rank", "word", "n"
    )


def sliding_word_counts(lines: DataFrame, size: str = "30 seconds", slide: str = "5 seconds") -> DataFrame:
    """Word counts over epoch-aligned windows of arrival time sliding by ``slide``."""
    words = lines.select("arrived_at", F.explode(split_separators(F.col("line"))).alias("word"))
    return (
        words.groupBy(F.window("arrived_at", size, slide).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")
    )


def batch_word_sketches(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """A mergeable HyperLogLog sketch of the distinct words of every 5-second batch.

    Words get a one-character prefix so that the empty word is counted too (the
    sketch ignores empty strings); a batch of blank lines still gets a row."""
    words = with_batch_start(lines).select(
        "batch_start", F.explode_outer(split_separators(F.col("line"))).alias("word")
    )
    return words.groupBy("batch_start").agg(
        F.hll_sketch_agg(F.concat(F.lit("w"), F.col("word")), lg_k).alias("sketch")
    )


def merge_word_sketches(sketches: DataFrame) -> DataFrame:
    """Union the sketches of each batch and estimate its distinct words."""
    return sketches.groupBy("batch_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_words")
    )


def hourly_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every word per UTC hour of arrival: ``hour, word, n``."""
    return word_counts(lines.withColumn("hour", epoch_floor(F.col("arrived_at"), 3600)), by=("hour",))


def trending_words(hourly: DataFrame, at_least: int = 5, factor: int = 3, hours: int = 24) -> DataFrame:
    """Words used at least ``factor`` times as often in an hour as in the mean of the
    ``hours`` before: ``hour, word, n, before``; ``before`` is the word's count in these.

    An hour without the word adds nothing to that sum, so no rows are made for it. A word's
    rows meet in one task, one for each hour, however frequent the word is."""
    hour_number = F.floor(F.unix_micros("hour") / F.lit(3_600_000_000))
    day_before = Window.partitionBy("word").orderBy(hour_number).rangeBetween(-hours, -1)
    counted = hourly.withColumn("before", F.coalesce(F.sum("n").over(day_before), F.lit(0)))
    return counted.where((F.col("n") >= at_least) & (hours * F.col("n") >= factor * F.col("before"))).select(
        "hour", "word", "n", "before"
    )


def word_completions(counts: DataFrame, k: int = 5) -> DataFrame:
    """For every beginning of a word, the ``k`` most frequent longer words that start with
    it: ``prefix, rank, word, n``; ties go to the smaller word."""
    length = F.length("word")
    begun = counts.where(length > 1).withColumn("size", F.explode(F.sequence(F.lit(1), length - 1)))
    rows = begun.select(F.col("word").substr(F.lit(1), F.col("size")).alias("prefix"), "word", "n")
    return first_rows(rows, "prefix", [F.col("n").desc(), F.col("word").asc()], k).select("prefix", "rank", "word", "n")
