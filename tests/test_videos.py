"""CSV fields, leaders, the report file and the keyed merge table on small rows built here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loom.operators import series as series_ops
from loom.operators import videos as ops
from loom.plans.videos import latest_stats_table

HEADER = ",".join(ops.VIDEO_FIELDS)


def line(video_id, date, category, views, likes, dislikes, link, title="t"):
    fields = [video_id, date, title, "ch", category, "2026-02-25T03:39:01.542Z", "[none]",
              views, likes, dislikes, "1", link, "False", "True", "x", "d"]
    return ",".join(fields)


def lines_df(spark, lines, file_name="f.csv"):
    rows = [(file_name, i + 1, s) for i, s in enumerate([HEADER] + lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_field_check_statuses(spark):
    df = lines_df(spark, [
        line("a", "26.01.02", "1", "1", "1", "1", "u"),
        "a,b,c",
        line("a", "26.01.02", "1", "1", "1", "1", "u") + ",extra",
        'a,"open',
        '"x,y",' + ",".join(["z"] * 15),
    ])
    got = {r["line_no"]: (r["fields"], r["status"]) for r in ops.check_fields(df).collect()}
    assert got == {1: (16, "header"), 2: (16, "ok"), 3: (3, "short"), 4: (17, "long"), 5: (None, "unclosed_quote"),
                   6: (16, "ok")}


def test_odd_lines_and_quotes(spark):
    # Made-up lines: line ends and commas in quotes, quotes inside a field, no text, no line.
    rest = ",".join(["z"] * 13)
    df = lines_df(spark, ['"a\n,",""",""",x"y,"z,' + rest, "", ",".join(['"', '"', "b"]) + "," + rest, "," * 15, None])
    got = {r["line_no"]: (r["fields"], r["status"]) for r in ops.check_fields(df).collect()}
    assert got == {1: (16, "header"), 2: (16, "ok"), 3: (1, "short"), 4: (15, "short"), 5: (16, "ok"), 6: (None, "ok")}
    first = {r["line_no"]: (r["video_id"], r["trending_date"], r["title"]) for r in ops.typed_records(df).collect()}
    assert first == {2: ("a\n,", None, 'x"y,"z'), 5: ("", None, ""), 6: (None, None, None)}


def test_typed_values(spark):
    df = lines_df(spark, [
        line("a", "26.27.02", "1", "12", "-1", "1.2e6", "u", title='"A ""quoted"", title"'),
        line("b", "26.30.02", "1", "N/A", "", "99999999999999999999", "u"),
    ])
    got = {r["video_id"]: r for r in ops.typed_records(df).collect()}
    a, b = got["a"], got["b"]
    assert str(a["trending_date"]) == "2026-02-27" and a["title"] == 'A "quoted", title'
    assert (a["views"], a["likes"], a["dislikes"]) == (12, -1, None)
    assert (a["comments_disabled"], a["ratings_disabled"], a["video_error_or_removed"]) == (False, True, None)
    assert b["trending_date"] is None and (b["views"], b["likes"], b["dislikes"]) == (None, None, None)


def pick(r):
    return r["views_video_id"], r["likes_video_id"], r["dislikes_video_id"]


def test_latest_stats_merges_in_any_order_and_twice(spark, scratch_dir):
    f1 = lines_df(spark, [line("v", "26.01.03", "1", "5", "1", "1", "u"), line("w", "26.01.03", "1", "", "1", "1", "u")],
                  "a.csv")
    f2 = lines_df(spark, [line("v", "26.01.03", "1", "9", "1", "1", "u"), line("w", "26.01.03", "1", "3", "1", "1", "u")],
                  "b.csv")
    results = []
    for order in ((f1, f2), (f2, f1, f2)):
        table = latest_stats_table(os.path.join(scratch_dir, f"t{len(results)}"))
        for part in order:
            table.merge_by(ops.typed_records(part), "file_name")
        results.append(sorted(map(tuple, table.read(spark).collect())))
    assert results[0] == results[1]
    got = {r[0]: (r[4], r[8]) for r in results[0]}
    assert got == {"v": (9, "b.csv"), "w": (3, "b.csv")}


def test_yearly_lines(spark):
    rows = [("s", 1, "1957\t" + "\t".join(["01"] * 13)), ("s", 2, ""), ("s", 3, "1958\t00\tNA"),
            ("s", 4, "1959\t" + "\t".join(["02"] * 14))]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = {r["line_no"]: r for r in series_ops.parse_yearly(df).collect()}
    assert set(parsed) == {1, 3, 4}
    assert parsed[1]["well_formed"] and parsed[1]["readings"][0] == 1
    assert parsed[3]["readings"] == [0, None] and not parsed[3]["well_formed"]
    assert parsed[4]["fields"] == 15 and not parsed[4]["well_formed"]
    months = series_ops.monthly_readings(series_ops.parse_yearly(df))
    assert months.count() == 12 and months.agg(F.max("month")).first()[0] == 12


def test_raw_text_files(spark, scratch_dir):
    from loom.plans.series import read_series_files
    from loom.plans.videos import read_video_files

    tsv = os.path.join(scratch_dir, "series")
    os.makedirs(tsv)
    with open(os.path.join(tsv, "a.tsv"), "w", encoding="utf-8") as fh:
        fh.write("1957\t" + "\t".join(["01"] * 13) + "\n\n1958\t00\n")
    got = {r["line_no"]: r["well_formed"] for r in read_series_files(spark, tsv).collect()}
    assert got == {1: True, 3: False}

    csv = os.path.join(scratch_dir, "csv")
    os.makedirs(csv)
    with open(os.path.join(csv, "e.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + line("v", "26.01.03", "7", "5", "1", "1", "u") + "\n" + "short,line\n")
    rows = read_video_files(spark, csv).collect()
    assert [(r["video_id"], r["line_no"], r["views"]) for r in rows] == [("v", 2, 5)]
