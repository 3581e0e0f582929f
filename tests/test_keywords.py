"""Tokens, tags, runs and important words on small rows built here."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from loom.operators import keywords as ops
from loom.operators import tagger

# A starter lexicon: function words and a few verbs.
LEXICON = {
    "DT": "the a an this that",
    "PRP": "it",
    "VB": "be",
    "IN": "of in on for with by as at from",
    "CC": "and or but",
    "VBZ": "is",
    "RB": "not",
    "TO": "to",
    "VBP": "are",
    "MD": "will can",
    "VBD": "was",
}


def lexicon(spark):
    rows = [(w, tag) for tag, words in LEXICON.items() for w in words.split()]
    return spark.createDataFrame(rows, "word string, tag string")


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_important_words_example(spark):
    text = "The dog is quickly chasing the famous cats, and the dog wanted to run 1,000 miles."
    d = docs(spark, [text])
    assert ops.important_words(d, lexicon(spark)).first()["words"] == [
        "dog", "is", "quickly", "chasing", "famous", "wanted",
    ]
    runs = ops.tag_run_rows(d, lexicon(spark)).collect()
    assert len(runs) == 15
    assert max(r["run_id"] for r in runs) == 4


def test_empty_null_and_punctuation_give_empty_words(spark):
    d = docs(spark, [None, "", "   ", "?!... ,", "Run RUN run"])
    got = {r["doc_id"]: (r["text_lower"], r["words"]) for r in ops.important_words(d, lexicon(spark)).collect()}
    assert got[0] == (None, [])
    assert got[1] == ("", []) and got[2] == ("   ", []) and got[3] == ("?!... ,", [])
    assert got[4] == ("run run run", ["run"])


def test_ascii_case_does_not_change_words(spark):
    texts = ["It Was a GREAT day to Run home quickly.", "it was a great day to run home quickly."]
    got = [r["words"] for r in ops.important_words(docs(spark, texts), lexicon(spark)).orderBy("doc_id").collect()]
    assert got[0] == got[1]


def test_content_tags_are_exactly_eight(spark):
    tags = ["NN", "NNS", "NNP", "NNPS", "JJ", "JJR", "JJS", "RB", "RBR", "RBS", "VB", "VBD", "VBG", "VBN",
            "VBP", "VBZ", "DT", "IN", "CD", "SYM", "MD", "TO"]
    lex = spark.createDataFrame([(f"w{i}", t) for i, t in enumerate(tags)], "word string, tag string")
    d = docs(spark, [" ".join(f"w{i}" for i in range(len(tags)))])
    kept = {r["tag"] for r in ops.content_word_rows(d, lex).collect()}
    assert kept == {"NN", "JJ", "RB", "VBD", "VBG", "VBN", "VBP", "VBZ"}


def test_suffix_rules_and_context(spark):
    d = docs(spark, ["# 42 slowly running walked biggest capable cats to jump will sing dog"])
    got = {r["token"]: r["tag"] for r in ops.pos_tag_rows(d, lexicon(spark)).collect()}
    assert got == {
        "#": "SYM", "42": "CD", "slowly": "RB", "running": "VBG", "walked": "VBD", "biggest": "JJS",
        "capable": "JJ", "cats": "NNS", "to": "TO", "jump": "VB", "will": "MD", "sing": "VBG", "dog": "NN",
    }


def test_long_documents_and_large_lexicons_cost_linear_work(spark):
    known = spark.range(50_000).select(F.concat(F.lit("w"), "id").alias("word"), F.lit("JJ").alias("tag"))
    texts = [" ".join(f"w{i}" for i in range(40_000, 60_000))]
    start = time.monotonic()
    words = ops.important_words(docs(spark, texts), known, tags=["JJ"]).first()["words"]
    assert words == [f"w{i}" for i in range(40_000, 50_000)]
    runs = ops.tag_run_rows(docs(spark, texts), known, tags=["JJ"]).groupBy("run_id", "kept").count()
    assert sorted(map(tuple, runs.collect())) == [(0, True, 10_000), (1, False, 10_000)]
    assert time.monotonic() - start < 60


def test_a_word_with_two_tags_gives_one_row(spark):
    lex = spark.createDataFrame([("run", "VBP"), ("run", "NN")], "word string, tag string")
    assert [r["tag"] for r in ops.pos_tag_rows(docs(spark, ["run"]), lex).collect()] == ["NN"]


def test_documents_that_share_an_id_stay_apart(spark):
    rows = [(1, "big dog to run"), (1, "big dog to run"), (1, "the cat"), (None, "a cat"), (2, None)]
    d = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(((r["doc_id"], r["text_lower"], r["words"]) for r in ops.important_words(d, lexicon(spark)).collect()), key=str)
    assert got == sorted(
        [(1, rows[0][1], ["big", "dog"])] * 2 + [(1, "the cat", ["cat"]), (None, "a cat", ["cat"]), (2, None, [])], key=str
    )
    runs = ops.tag_run_rows(d.where("doc_id = 1"), lexicon(spark)).collect()
    assert sorted((r["token"], r["run_id"]) for r in runs) == sorted(
        [("big", 0), ("dog", 0), ("to", 1), ("run", 1)] * 2 + [("the", 0), ("cat", 1)]
    )


def test_rule_tagger_context_needs_the_adjacent_row(spark):
    rows = [(1, 0, "to", "TO"), (1, 1, "Run", "VB"), (2, 0, "to", "TO"), (2, 2, "run", "NN")]
    words = spark.createDataFrame(rows, "sentence_id bigint, pos int, word string, tag string")
    got = {(r["sentence_id"], r["pos"]): r["rule_tag"] for r in tagger.rule_tags(words, lexicon(spark)).collect()}
    assert got[(1, 1)] == "VB" and got[(2, 2)] == "NN"


def test_lexicon_misses_counts_documents(spark):
    d = docs(spark, ["dogs dogs the", "dogs run", None])
    got = {r["token"]: (r["docs"], r["rule_tag"]) for r in
           ops.lexicon_misses(ops.distinct_token_rows(d), lexicon(spark)).collect()}
    assert got == {"dogs": (2, "NNS"), "run": (1, "NN")}


def test_tag_distribution_law(spark):
    d = docs(spark, ["the dog and the cat", "a dog", ""])
    rows = ops.pos_tag_rows(d, lexicon(spark))
    dist = ops.tag_distribution(rows)
    assert dist.agg(F.sum("tokens")).first()[0] == rows.count()
    got = {r["tag"]: (r["tokens"], r["docs"]) for r in dist.collect()}
    assert got["NN"] == (3, 2) and got["DT"] == (2, 2)
