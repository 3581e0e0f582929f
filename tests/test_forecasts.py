"""Forecasts and topics on rows where the answer is known; all made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from loom.operators import words as word_ops
from loom.operators.audit import alert_tuning
from loom.operators.forecast import forecast_views
from loom.operators.videos import tag_suggestions
from loom.plans import videos
from loom.streaming.batches import run_to_end
from loom.streaming.words import hourly_count_stream, read_trending_words
from tests.test_streams import stage

DAYS = "video_id string, trending_date date, views bigint"
FIRST = dt.date(2026, 3, 1)


def day(n):
    return FIRST + dt.timedelta(n)


def test_forecast_learns_growth_from_earlier_days_only(spark):
    draw = random.Random(3)
    rows = [(f"v{v}", day(d), int(1000 * (v + 1) * 1.5**d)) for v in range(30) for d in range(12) if d < 2 or draw.random() < 0.9]
    odd = [("new", day(11), 5), ("blank", day(3), None), ("blank", day(11), 40), ("zero", day(2), 0), ("zero", day(10), 7)]
    since = day(10)
    got = {r[:2]: r[2] for r in map(tuple, forecast_views(spark.createDataFrame(rows + odd, DAYS), since).collect())}
    asked = {r[:2]: r[2] for r in rows + odd if r[1] >= since and r[2] and r[0] != "new"}
    assert got.keys() == asked.keys() and None not in got.values()
    assert all(abs(got[k] - views) / views < 0.1 for k, views in asked.items() if k[0].startswith("v"))
    # Views of the day itself and of later days don't matter.
    changed = [(v, d, n * 50 if n and d == day(11) else n) for v, d, n in rows + odd]
    again = {r[:2]: r[2] for r in map(tuple, forecast_views(spark.createDataFrame(changed, DAYS), since).collect())}
    assert again == pytest.approx(got)


def test_forecast_with_nothing_to_learn_from(spark):
    rows = [("a", day(10), 100), ("a", day(11), 300)]
    assert [r["predicted_views"] for r in forecast_views(spark.createDataFrame(rows, DAYS), day(5)).collect()] == [pytest.approx(100)]
    assert forecast_views(spark.createDataFrame([], DAYS), day(5)).count() == 0


def test_forecast_of_the_given_table(spark, sf001):
    since = videos.FORECAST_SINCE
    gains = videos.video_daily_gains(spark, sf001).where("views > 0 AND previous_date IS NOT NULL").collect()
    views = {(r["video_id"], r["trending_date"]): r["views"] for r in gains if r["trending_date"] >= since}
    got = [tuple(r) for r in videos.video_views_forecast(spark, sf001).collect()]
    assert sorted(r[:2] for r in got) == sorted(views)
    errors = sorted(abs(r[2] - views[r[:2]]) / views[r[:2]] for r in got)
    assert errors[len(errors) // 2] <= 0.25


def test_window_lengths_must_be_multiples_of_the_slide(spark):
    rows = spark.createDataFrame([("a", dt.datetime(2026, 3, 2))], "account string, ts timestamp")
    with pytest.raises(ValueError, match="multiples"):
        alert_tuning(rows, lengths=(10, 12))
    assert {tuple(r) for r in alert_tuning(rows, lengths=(10,), thresholds=(1, 2)).collect()} == {(10, 1, 2, 1), (10, 2, 0, 0)}


def test_a_late_line_corrects_trending_words(spark, scratch_dir):
    src, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "out", "checkpoint"))
    schema = "seq bigint, arrived_at timestamp, line string"
    noon = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    batches = [[(1, noon, "go " * 5 + "stop")], [(2, noon - dt.timedelta(hours=24), "go " * 41)]]
    found = []
    for i, rows in enumerate(batches):
        stage(spark, src, i, rows, schema)
        lines = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        run_to_end(hourly_count_stream(lines, out, checkpoint))
        found.append(sorted((r["word"], r["n"], r["before"]) for r in read_trending_words(spark, out).collect()))
    assert found == [[("go", 5, 0)], [("go", 41, 0)]]


def test_completions_of_every_beginning(spark):
    counts = spark.createDataFrame([("go", 5), ("gone", 7), ("gold", 7), ("", 9), ("é😀x", 1), ("a", 3)], "word string, n bigint")
    got = sorted(map(tuple, word_ops.word_completions(counts, 2).collect()))
    assert got == [
        ("g", 1, "gold", 7), ("g", 2, "gone", 7), ("go", 1, "gold", 7), ("go", 2, "gone", 7), ("gol", 1, "gold", 7),
        ("gon", 1, "gone", 7), ("é", 1, "é😀x", 1), ("é😀", 1, "é😀x", 1),
    ]


def counted_rows(spark, rows, schema):
    """``rows`` as a table, and an accumulator of how many rows were read from it."""
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 8).map(seen), schema), read


def test_forecast_reads_its_input_once(spark):
    rows = [(f"v{v}", day(d), 1000 * (v + 1) * 2**d) for v in range(5) for d in range(6)]
    days, read = counted_rows(spark, rows, DAYS)
    assert forecast_views(days, day(4)).count() == 10
    assert read.value == len(rows)


def test_tag_suggestions_read_their_input_once(spark):
    rows = [("a", '"x"|"y"'), ("b", '"x"|"z"'), ("c", '"y"|"z"|"w"'), ("d", "[none]")]
    records, read = counted_rows(spark, rows, "video_id string, tags string")
    got = sorted(tuple(r) for r in tag_suggestions(records).collect())
    assert got == [
        ("a", "w", 1.0, 1), ("a", "z", 1.0, 2), ("b", "w", 1.0, 1), ("b", "y", 1.0, 2), ("c", "x", 1.0, 1),
    ]
    assert read.value == len(rows)


def test_tags_are_scored_for_records_without_a_video(spark):
    # Made-up records: one lacks its video, one comes twice, some have no tags.
    rows = [(None, "a|b"), ("v", 'a|"c"'), ("v", "a|c"), ("w", "b|c||[none]"), ("x", "[none]"), ("y", None)]
    got = {tuple(r) for r in tag_suggestions(spark.createDataFrame(rows, "video_id string, tags string")).collect()}
    assert got == {(None, "c", 1.0, 1), ("v", "b", 0.5, 1), ("w", "a", 0.5, 1)}


def test_equal_scores_go_to_the_smaller_tag(spark):
    rows = [("v", "a"), ("w", "a|é|z|Z|𝒳|ﬀ")]
    got = tag_suggestions(spark.createDataFrame(rows, "video_id string, tags string"), 4).orderBy("rank").collect()
    assert [(r.video_id, r.tag) for r in got] == [("v", "Z"), ("v", "z"), ("v", "é"), ("v", "ﬀ")]


def test_tags_are_scored_by_numbers(spark):
    rows = spark.createDataFrame([("v", "a|b"), ("w", "b|c")], "video_id string, tags string")
    keys = re.findall(r"Aggregate\(keys=\[(.+?)\]", tag_suggestions(rows)._jdf.queryExecution().executedPlan().toString())
    assert keys and all(key.endswith("L") for group in keys for key in group.split(", "))
