"""Part-of-speech taggers on a gold-tagged corpus (``sentence_id, pos, word, tag``).

- The rule tagger (lexicon, suffix rules, one context rule) measured per gold tag.
- A tagger trained from the corpus: most frequent tag per (previous word, word), per
  word, per suffix, with back-off in that order. Its tables are saved and loaded.
- Transformation-based learning of context rules that correct the rule tagger.

Context always comes from the row at ``pos - 1`` (or ``pos + 1``) of the same sentence.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.tags import context_tag, suffix_tag
from loom.operators.keywords import one_tag_per_word
from loom.session import checkpoint_root

SUFFIX_LENGTH = 3
DEFAULT_TAG = "NN"


def _sentence_window() -> Window:
    return Window.partitionBy("sentence_id").orderBy("pos")


def neighbour(col: str, offset: int) -> F.Column:
    """Value of ``col`` at ``pos + offset`` of the same sentence, null if that row is absent."""
    w = _sentence_window()
    near_pos = F.lag("pos", -offset).over(w) if offset < 0 else F.lead("pos", offset).over(w)
    near = F.lag(col, -offset).over(w) if offset < 0 else F.lead(col, offset).over(w)
    return F.when(near_pos == F.col("pos") + offset, near)


def rule_tags(words: DataFrame, lexicon) -> DataFrame:
    """Add ``first_tag`` (lexicon, else suffix rules, on the lower-cased word) and
    ``rule_tag`` (NN after a TO or MD first tag becomes VB)."""
    known = one_tag_per_word(lexicon).select(F.col("word").alias("_w"), F.col("tag").alias("_known"))
    tagged = (
        words.withColumn("_w", F.lower("word"))
        .join(known, "_w", "left")
        .withColumn("first_tag", F.coalesce(F.col("_known"), suffix_tag(F.col("_w"))))
        .drop("_w", "_known")
    )
    return tagged.withColumn("rule_tag", context_tag(F.col("first_tag"), neighbour("first_tag", -1)))


def accuracy_by_tag(words: DataFrame, predicted: str = "rule_tag") -> DataFrame:
    """Per gold tag: rows, rows predicted right, and their share."""
    return (
        words.groupBy("tag")
        .agg(F.count(F.lit(1)).alias("tokens"), F.count_if(F.col(predicted) == F.col("tag")).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("tokens"))
    )


def confusion(words: DataFrame, predicted: str = "rule_tag") -> DataFrame:
    """Per gold tag and predicted tag: rows, and their share of the gold tag's rows.

    The counts are one partially combined aggregation; the share divides by a sum over
    the gold tag's rows of that result, which holds at most one row per tag pair."""
    counts = words.groupBy("tag", F.col(predicted).alias("predicted")).agg(F.count(F.lit(1)).alias("tokens"))
    per_gold = Window.partitionBy("tag")
    return counts.withColumn("share", F.col("tokens") / F.sum("tokens").over(per_gold))


def _most_frequent(rows: DataFrame, keys: list[str], min_count: int = 1) -> DataFrame:
    """Most frequent tag per key (ties to the smaller tag) with its count."""
    counts = rows.groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.struct("tag", "n"), F.struct(F.bitwise_not(F.col("n")), F.col("tag")))
    return (
        counts.groupBy(*keys)
        .agg(best.alias("b"))
        .select(*keys, F.col("b.tag").alias("tag"), F.col("b.n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _features(words: DataFrame) -> DataFrame:
    lower = F.lower(F.col("word"))
    return (
        words.withColumn("w", lower)
        .withColumn("prev_w", F.coalesce(neighbour("w", -1), F.lit("<s>")))
        .withColumn("suffix", F.substring(F.col("w"), -SUFFIX_LENGTH, SUFFIX_LENGTH))
    )


@dataclass
class TrainedTagger:
    """Lookup tables of a trained tagger: (previous word, word), word and suffix to tag."""

    bigrams: DataFrame
    words: DataFrame
    suffixes: DataFrame

    def save(self, path: str) -> None:
        for name in ("bigrams", "words", "suffixes"):
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainedTagger:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in ("bigrams", "words", "suffixes")))

    def tag(self, words: DataFrame) -> DataFrame:
        """Predict ``tag`` for rows ``sentence_id, pos, word``; gold tags are not read.

        Spark broadcasts the lookup tables that are small enough, so the word rows are
        not shuffled; larger ones are joined by key, where adaptive execution splits
        skewed keys."""
        feats = _features(words.select("sentence_id", "pos", "word"))
        bi = self.bigrams.select("prev_w", "w", F.col("tag").alias("_bi"))
        uni = self.words.select("w", F.col("tag").alias("_uni"))
        suf = self.suffixes.select("suffix", F.col("tag").alias("_suf"))
        joined = (
            feats.join(bi, ["prev_w", "w"], "left")
            .join(uni, "w", "left")
            .join(suf, "suffix", "left")
        )
        guess = F.coalesce(F.col("_bi"), F.col("_uni"), F.col("_suf"), F.lit(DEFAULT_TAG))
        return joined.select("sentence_id", "pos", guess.alias("tag"))


def train_tagger(train: DataFrame, min_bigram: int = 2) -> TrainedTagger:
    """Count the training corpus into the three lookup tables."""
    feats = _features(train).select("prev_w", "w", "suffix", "tag")
    return TrainedTagger(
        bigrams=_most_frequent(feats, ["prev_w", "w"], min_bigram),
        words=_most_frequent(feats, ["w"]),
        suffixes=_most_frequent(feats, ["suffix"]),
    )


TEMPLATES = ("prev_tag", "next_tag", "prev_word")


def _with_context(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("prev_tag", F.coalesce(neighbour("cur", -1), F.lit("<s>")))
        .withColumn("next_tag", F.coalesce(neighbour("cur", 1), F.lit("</s>")))
        .withColumn("prev_word", F.coalesce(neighbour("w", -1), F.lit("<s>")))
    )


def best_rule(rows: DataFrame) -> DataFrame:
    """The single rule with the highest net gain over ``rows`` (one row at most).

    A rule "change tag A to B when <template> is C" fixes the rows tagged A whose gold
    tag is B and breaks those whose gold tag is A. Counts per (template, A, C, gold)
    come from one aggregation; the gain of every candidate follows from them."""
    stacked = rows.select(
        "cur", "tag",
        F.explode(F.array(*[F.struct(F.lit(t).alias("template"), F.col(t).alias("cond")) for t in TEMPLATES])).alias("c"),
    ).select("c.template", "c.cond", F.col("cur").alias("from_tag"), F.col("tag").alias("gold"))
    counts = stacked.groupBy("template", "from_tag", "cond", "gold").agg(F.count(F.lit(1)).alias("n"))
    kept = counts.where(F.col("gold") == F.col("from_tag")).select(
        "template", "from_tag", "cond", F.col("n").alias("broken")
    )
    gains = (
        counts.where(F.col("gold") != F.col("from_tag"))
        .join(kept, ["template", "from_tag", "cond"], "left")
        .select(
            "template", "from_tag", "cond", F.col("gold").alias("to_tag"), F.col("n").alias("fixed"),
            F.coalesce(F.col("broken"), F.lit(0)).alias("broken"),
        )
        .withColumn("score", F.col("fixed") - F.col("broken"))
    )
    return gains.orderBy(F.col("score").desc(), "template", "from_tag", "cond", "to_tag").limit(1)


def learn_rules(spark: SparkSession, words: DataFrame, lexicon, min_share: float = 0.0005) -> DataFrame:
    """Learn ordered context rules that move the rule tagger toward the gold tags, until
    no rule corrects more than ``min_share`` of the corpus (and two words) on balance.

    Each round is one window pass and one aggregation over the corpus; only the winning
    rule comes back to the driver. The corpus with its current tags is checkpointed
    every round so the plan does not grow with the number of rules."""
    checkpoint_root(spark)
    base = rule_tags(words, lexicon).select(
        "sentence_id", "pos", "tag", F.lower(F.col("word")).alias("w"), F.col("rule_tag").alias("cur")
    )
    rows = base.checkpoint()
    total = rows.count()
    learned = []
    for rank in itertools.count(1):
        ctx = _with_context(rows)
        found = best_rule(ctx).collect()
        if not found or found[0]["score"] < max(2, min_share * total):
            break
        r = found[0]
        hit = (F.col("cur") == r["from_tag"]) & (F.col(r["template"]) == r["cond"])
        rows = ctx.withColumn("cur", F.when(hit, F.lit(r["to_tag"])).otherwise(F.col("cur"))).select(
            "sentence_id", "pos", "tag", "w", "cur"
        ).checkpoint()
        correct = rows.where(F.col("cur") == F.col("tag")).count()
        learned.append(
            (rank, r["template"], r["cond"], r["from_tag"], r["to_tag"], int(r["score"]), correct / total if total else None)
        )
    schema = "rank int, template string, cond string, from_tag string, to_tag string, score bigint, accuracy double"
    return spark.createDataFrame(learned, schema)
