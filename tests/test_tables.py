"""Written tables: day partitions replaced only where recomputed, reruns that give the
same table, and results that do not depend on input partitioning."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loom.operators import videos as video_ops
from loom.operators import topics as topic_ops
from loom.operators.videos import VIDEO_FIELDS
from loom.plans import audit, videos
from loom.plans.videos import _records as video_records


def test_backfill_replaces_only_recomputed_days(spark, scratch_dir):
    out = os.path.join(scratch_dir, "alerts")
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    first = spark.createDataFrame([("a", 1, d1), ("b", 2, d2)], "account string, failures bigint, day date")
    audit.write_days(first, out)
    second = spark.createDataFrame([("c", 3, d2)], "account string, failures bigint, day date")
    audit.write_days(second, out)
    got = sorted((r["account"], r["day"]) for r in spark.read.parquet(out).collect())
    assert got == [("a", d1), ("c", d2)]


def test_a_recomputed_day_without_alerts_ends_up_empty(spark, scratch_dir):
    out = os.path.join(scratch_dir, "alerts")
    days = [dt.date(2026, 3, n) for n in (2, 3, 4)]
    first = spark.createDataFrame([("a", 1, days[0]), ("b", 2, days[1])], "account string, failures bigint, day date")
    audit.write_days(first, out)
    again = spark.createDataFrame([("c", 3, days[0]), ("d", 4, days[2])], first.schema)
    audit.write_days(again, out, days[1:])
    got = sorted((r["account"], r["day"]) for r in audit.read_days(spark, out, first.schema).collect())
    assert got == [("a", days[0]), ("d", days[2])]


def test_partition_summary_of_gaps_copies_and_late_records(spark):
    start = dt.datetime(2026, 3, 2)
    rows = [(3, 0, b"a"), (4, 9, None), (4, 9, None), (7, 5, b"b"), (8, 9, b"c"), (9, 8, b"d")]
    rows = [("t", 0, offset, start + dt.timedelta(seconds=s), value) for offset, s, value in rows]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = topic_ops.partition_summary(records).first()
    assert (got["records"], got["min_offset"], got["max_offset"], got["missing_offsets"]) == (5, 3, 9, 2)
    assert (got["null_values"], got["out_of_order"]) == (1, 2)


def test_windows_must_be_a_multiple_of_the_slide(spark):
    rows = spark.createDataFrame([("a", dt.datetime(2026, 3, 2))], "account string, ts timestamp")
    with pytest.raises(ValueError, match="multiple"):
        audit.ops.sliding_counts(rows, size="30 seconds", slide="7 seconds")


def test_report_from_csv_files(spark, scratch_dir):
    fields = ["v1", "26.02.03", "t", "c", "10", "2026-03-02T00:00:00.000Z", "x", "5", "4", "3", "2", "link", *["False"] * 3, "d"]
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/videos.csv", "w") as f:
        f.write(",".join(VIDEO_FIELDS) + "\n" + ",".join(fields) + "\n")
    lines = videos.category_report_from_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").orderBy("line_no").collect()
    assert [r["line"] for r in lines][1:] == ["most views: v1,link", "most likes: v1,link", "most dislikes: v1,link"]


def test_leaders_do_not_depend_on_partitioning(spark, sf001):
    records = video_records(spark, sf001)
    one = sorted(map(tuple, video_ops.category_leaders(records.repartition(1)).collect()))
    many = sorted(map(tuple, video_ops.category_leaders(records.repartition(7, F.rand(3))).collect()))
    assert one == many


def test_backfill_without_failures_is_an_empty_table(spark, sf0001, scratch_dir):
    records = spark.read.parquet(os.path.join(sf0001, "audit_records.parquet"))
    records.limit(0).write.parquet(os.path.join(scratch_dir, "audit_records.parquet"))
    assert audit.login_anomaly_backfill(spark, scratch_dir).count() == 0


def test_successes_of_an_account_named_failed_are_no_failures(spark, sf0001, scratch_dir):
    # The lines are made up for the test.
    line = b'type=USER_LOGIN msg=audit(1.000:1): acct="failed_sync" addr=192.0.2.1 res=success'
    start = dt.datetime(2026, 3, 2)
    schema = spark.read.parquet(os.path.join(sf0001, "audit_records.parquet")).schema
    rows = [(None, line, "audit", 0, i, start + dt.timedelta(seconds=i), 0) for i in range(8)]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, "audit_records.parquet"))
    assert audit.logins_after_failures(spark, scratch_dir).count() == 0


def highest(rows, group):
    return rows.groupBy(*group).agg(F.max("n").alias("n"))
