"""Stream jobs driven through several micro-batches, a late line and a restart.

Input files are staged one per micro-batch with rising modification times; each test
works in its own new folder."""

from __future__ import annotations

import datetime as dt
import os
from loom.streaming import words as streams
from loom.streaming.batches import run_to_end

T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
LINE_SCHEMA = "seq bigint, arrived_at timestamp, line string"


def stage(spark, folder, part, rows, schema=LINE_SCHEMA):
    """Write ``rows`` as one new Parquet file of ``folder`` with a later mtime."""
    out = os.path.join(folder, f"part-{part:03d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        t = 1_700_000_000 + part * 10
        os.utime(os.path.join(out, name), (t, t))
    return out


def line_stream(spark, folder):
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).option("pathGlobFilter", "*.parquet").parquet(folder)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_batches_count_alone_and_late_lines_join_their_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    stage(spark, src, 0, [(1, at(0), "a b a")])
    stage(spark, src, 1, [(2, at(5), "a c")])
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_to_end(streams.word_count_stream(line_stream(spark, src), out, cp))
    got = {(r["batch_start"], r["word"]): r["n"] for r in streams.read_word_counts(spark, out).collect()}
    b0, b1 = at(0).replace(tzinfo=None), at(5).replace(tzinfo=None)
    assert got == {(b0, "a"): 2, (b0, "b"): 1, (b1, "a"): 1, (b1, "c"): 1}

    # A late line of the first batch arrives in a third micro-batch, after a restart.
    stage(spark, src, 2, [(3, at(1), "b")])
    run_to_end(streams.word_count_stream(line_stream(spark, src), out, cp))
    got = {(r["batch_start"], r["word"]): r["n"] for r in streams.read_word_counts(spark, out).collect()}
    assert got[(b0, "b")] == 2 and got[(b0, "a")] == 2 and got[(b1, "a")] == 1
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 3


def test_running_totals_survive_a_restart_without_double_counting(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    stage(spark, src, 0, [(1, at(0), "x y")])
    run_to_end(streams.running_totals_stream(line_stream(spark, src), out, cp))
    stage(spark, src, 1, [(2, at(12), "x")])
    run_to_end(streams.running_totals_stream(line_stream(spark, src), out, cp))
    got = {r["word"]: (r["n"], r["last_batch_start"]) for r in streams.read_running_totals(spark, out).collect()}
    assert got == {"x": (2, at(10).replace(tzinfo=None)), "y": (1, at(0).replace(tzinfo=None))}


def test_preview_keeps_first_ten_by_seq_across_micro_batches(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    stage(spark, src, 0, [(i, at(1), f"l{i}") for i in range(5, 17)])
    stage(spark, src, 1, [(i, at(2), f"l{i}") for i in range(0, 5)])
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_to_end(streams.preview_stream(line_stream(spark, src), out, cp))
    got = sorted((r["rank"], r["seq"]) for r in streams.read_preview(spark, out).collect())
    assert got == [(i + 1, i) for i in range(10)]


def test_distinct_word_sketch_counts_the_empty_word_and_blank_batches(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    stage(spark, src, 0, [(1, at(0), " a"), (2, at(0), "a b"), (3, at(7), "   ")])
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_to_end(streams.distinct_word_stream(line_stream(spark, src), out, cp))
    got = {r["batch_start"]: r["distinct_words"] for r in streams.read_distinct_words(spark, out).collect()}
    assert got == {at(0).replace(tzinfo=None): 3.0, at(5).replace(tzinfo=None): 0.0}


RECORDS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"


def write_file(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)
    os.utime(path, (mtime.timestamp(), mtime.timestamp()))
