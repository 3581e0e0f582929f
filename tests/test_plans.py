"""Plan shape of the core jobs: filters and columns reach the scan, no Python in the
hot path, one shuffle where one is enough, and a per-task limit before top-k shuffles."""

from __future__ import annotations

import re

from loom.llm import collocations, lines, toxicity
from loom.plans import audit, keywords, videos


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_failed_login_scan_is_pruned_and_filtered(spark, sf001):
    text = plan(audit.failed_login_accounts(spark, sf001))
    assert "PushedFilters: [IsNotNull(value)]" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "key:" not in scan and "timestamp_type" not in scan
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_sliding_counts_shuffle_twice_at_most(spark, sf001):
    text = plan(audit.sliding_failure_counts(spark, sf001))
    assert text.count("Exchange hashpartitioning") <= 2
    assert "Expand" in text


def test_leaders_are_one_aggregation(spark, sf001):
    text = plan(videos.category_leaders(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Python" not in text


def test_fields_of_a_video_line_are_counted_once(spark, sf001):
    assert optimized(videos.video_csv_scan(spark, sf001)).count("regexp_replace") == 1


def test_tags_broadcast_the_lexicon_and_leave_tokens_in_place(spark, sf001):
    paragraphs = keywords.read_paragraphs(spark, f"{sf001}/paragraphs.parquet")
    text = plan(keywords.ops.pos_tag_rows(paragraphs, keywords._lexicon(spark, sf001)))
    assert text.count("BroadcastHashJoin") == 2 and "Python" not in text
    assert "SortMergeJoin" not in text and "Window" not in text


def test_audit_fields_are_cut_from_the_line_at_most_twice(spark, sf001):
    lines = audit.ops.record_lines(spark.read.parquet(f"{sf001}/audit_records.parquet"))
    assert optimized(audit.ops.parse_audit_records(lines).select("addr")).count("addr=") <= 2


def shuffled_columns(df, capsys) -> set[str]:
    """Names of the columns that go through a shuffle when no table is small."""
    session = df.sparkSession
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df.select("*").explain("formatted")
    finally:
        session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out, re.M)
    assert inputs
    return {re.sub(r"#\d+L?$", "", column) for line in inputs for column in line.split(", ")}


def test_texts_to_learn_toxicity_from_are_not_shuffled(spark, sf001, capsys):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    columns = shuffled_columns(toxicity.training_rows(docs, labels, 100), capsys)
    assert "near" in columns and "text" not in columns


def test_blocks_stay_in_place_for_few_phrases(spark, capsys):
    blocks = spark.createDataFrame([(1, b"x"), (2, b"y")], "block long, codes binary")
    groups = spark.createDataFrame([(7, 1), (8, 1), (9, 2)], "key long, block long")
    few, many = (collocations.with_own(blocks, groups, limit) for limit in (3, 2))
    assert "codes" not in shuffled_columns(few, capsys) and "codes" in shuffled_columns(many, capsys)
    assert [{r.block: sorted(r.frequent) for r in df.collect()} for df in (few, many)] == [{1: [7, 8], 2: [9]}] * 2


def test_letters_of_lines_are_counted_before_lines_meet(spark):
    docs = spark.createDataFrame([(1, "a line that two documents have, up to one edit"), (2, "a line that two documents have, up to one edits")], "doc_id long, text string")
    found = lines.repeated_lines(docs)
    assert [r.doc_id for r in found.collect()] == [2]
    text = optimized(found)
    assert "letters_0" in text and "translate(" not in text and "regexp" not in text
