"""The line splitter against a direct model of a regex split that drops trailing empty
pieces, and word counts on small rows built here."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loom.functions.text import split_separators
from loom.operators import words as ops


def model_split(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r+]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = {
    "a+b": ["a", "b"],
    "a  b": ["a", "", "b"],
    " a": ["", "a"],
    "": [""],
    "a  ": ["a"],
    "  ": [],
    "c++ x": ["c", "", "", "x"],
    "+": [],
    "A a, a": ["A", "a,", "a"],
    "a\tb\x0bc\xa0d": ["a", "b", "c\xa0d"],
}


def test_split_edge_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "line string")
    got = {r["line"]: list(r["t"]) for r in df.select("line", split_separators(F.col("line")).alias("t")).collect()}
    assert got == CASES


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab +\t\x0b\xa0\n\r\fé", max_size=12), min_size=1, max_size=200))
def test_split_matches_model(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["t"]) for r in df.select("i", split_separators(F.col("line")).alias("t")).collect()}
    assert got == {i: model_split(s) for i, s in enumerate(lines)}


def test_word_counts_keep_case_and_empty_word(spark):
    df = spark.createDataFrame([("The the  the",), ("",), ("  ",)], "line string")
    got = {r["word"]: r["n"] for r in ops.word_counts(df).collect()}
    assert got == {"The": 1, "the": 2, "": 2}
