"""Jobs over the gold-tagged corpus (``tagged_words``) and the tag lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators import tagger as ops
from loom.plans.keywords import LEXICON_SCHEMA, SUFFIX_CASE
from loom.session import balanced, table_path, work_dir

WORDS_SCHEMA = "sentence_id bigint, pos int, word string, tag string"
HELD_OUT_EVERY = 10


def _words(spark: SparkSession, base_dir: str) -> DataFrame:
    return balanced(spark.read.schema(WORDS_SCHEMA).parquet(table_path(base_dir, "tagged_words")))


def _lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(LEXICON_SCHEMA).parquet(table_path(base_dir, "pos_lexicon"))


def tagger_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the rule tagger against the gold tags, per gold tag."""
    return ops.accuracy_by_tag(ops.rule_tags(_words(spark, base_dir), _lexicon(spark, base_dir)))


def tagger_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per gold tag and rule tag, with their share of the gold tag: which tags the
    rule tagger mistakes for which."""
    return ops.confusion(ops.rule_tags(_words(spark, base_dir), _lexicon(spark, base_dir)))


def held_out(words: DataFrame) -> DataFrame:
    """Sentences kept out of training: every tenth sentence id."""
    return words.where(F.col("sentence_id") % HELD_OUT_EVERY == 0)


def training(words: DataFrame) -> DataFrame:
    """Sentences used for training: all but every tenth sentence id."""
    return words.where(F.col("sentence_id") % HELD_OUT_EVERY != 0)


def pos_tagger_train(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train a tagger on the training sentences, save it, and tag the held-out ones
    with the saved model (their gold tags are not shown to it). Copies of a
    (sentence, position) row are counted and tagged once."""
    words = _words(spark, base_dir).dropDuplicates(["sentence_id", "pos"])
    model_dir = model_dir or work_dir(spark, "pos-tagger")
    ops.train_tagger(training(words)).save(model_dir)
    model = ops.TrainedTagger.load(spark, model_dir)
    return model.tag(held_out(words).drop("tag"))


def tag_rule_learning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered context rules that correct the rule tagger toward the gold tags, with
    the corpus accuracy after each rule."""
    return ops.learn_rules(spark, _words(spark, base_dir), _lexicon(spark, base_dir))


# Reference SQL (DuckDB, input tables as views by name) stating what the accuracy and
# confusion jobs return; the test suite compares the jobs with it.

RULE_TAGS_CTE = """lw AS (SELECT sentence_id, pos, tag, lower(word) AS token FROM tagged_words),
ft AS (
    SELECT lw.*, coalesce(l.tag, """ + SUFFIX_CASE + """) AS first_tag
    FROM lw LEFT JOIN pos_lexicon l ON l.word = lw.token
),
rt AS (
    SELECT *, CASE WHEN first_tag = 'NN'
        AND lag(pos) OVER (PARTITION BY sentence_id ORDER BY pos) = pos - 1
        AND lag(first_tag) OVER (PARTITION BY sentence_id ORDER BY pos) IN ('TO', 'MD') THEN 'VB'
        ELSE first_tag END AS rule_tag
    FROM ft
)"""

TAGGER_ACCURACY_SQL = f"""WITH {RULE_TAGS_CTE}
SELECT tag, count(*) AS tokens, count(*) FILTER (WHERE rule_tag = tag) AS correct,
    count(*) FILTER (WHERE rule_tag = tag) / count(*) AS accuracy
FROM rt GROUP BY tag"""

TAGGER_CONFUSION_SQL = f"""WITH {RULE_TAGS_CTE}
SELECT tag, rule_tag AS predicted, count(*) AS tokens,
    count(*) / sum(count(*)) OVER (PARTITION BY tag) AS share
FROM rt GROUP BY tag, rule_tag"""
