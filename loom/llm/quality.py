"""Quality rules: plain counts per text, then likeness to trusted text.

Every word and every pair of neighbouring words is hashed into one of ``BUCKETS``
buckets. Two multinomials over the buckets are estimated: one from the whole corpus, one
from trusted documents and pulled towards the first as far as these are few. A document's
score is the mean log-likelihood ratio of its n-grams under the two. Dividing by the number of n-grams makes texts of all lengths
comparable, and one fixed threshold decides on every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.llm.text import SEPARATOR_RUN, WORD_CHAR, fresh, pinned, spread, word_hashes

BUCKETS = 1 << 14
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Mean log ratio per n-gram under which a text is unlike trusted text.
MIN_RATIO = -0.06
#: N-grams of average corpus text that are counted with the trusted ones. With few trusted
#: documents, words that they happen to lack then say little against a text.
PRIOR = 300_000
#: Trusted documents to learn from; more don't change the bucket shares noticeably.
MAX_TRUSTED = 20_000


def repeat_count(df: DataFrame, hashes: str, out: str) -> DataFrame:
    """Add ``out``: how many words lie in a 3-word window that the text has at least
    twice; ``hashes`` holds the words' hashes.

    Most texts have no such window, which a hash set tells. For the others each window
    becomes one long: the upper bits of its hash, then its position. Sorted, equal
    windows are neighbours, so the work is that of one sort per text. A text of n words
    compares 63 - log2(n) bits of each hash.
    """
    windows, mask, order, starts = fresh(df, "_windows", "_mask", "_order", "_starts")
    none = F.array().cast("array<bigint>")

    def window(x: Column, i: Column) -> Column:
        return F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2))

    df = df.withColumn(windows, F.when(F.size(hashes) >= 3, F.slice(F.transform(hashes, window), 1, F.size(hashes) - 2)).otherwise(none))
    df = df.withColumn(windows, F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.col(windows)).otherwise(none))
    df = df.withColumn(mask, -F.expr(f"shiftleft(1L, length(bin(size(`{windows}`))))"))
    df = pinned(df, order, F.sort_array(F.transform(windows, lambda x, i: x.bitwiseAND(F.col(mask)) + i)))

    def repeated(x: Column, i: Column) -> Column:
        same = [x.bitwiseXOR(F.get(order, i + step)).bitwiseAND(F.col(mask)) == 0 for step in (1, -1)]
        return same[0] | same[1]

    df = pinned(df, starts, F.sort_array(F.transform(F.filter(order, repeated), lambda x: x - x.bitwiseAND(F.col(mask)))))
    covered = F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return df.withColumn(out, total).drop(windows, mask, order, starts)


def word_bucket(x: Column) -> Column:
    """Bucket of the word with hash ``x``."""
    return x.bitwiseAND(F.lit(BUCKETS - 1).cast("long")).cast("int")


def pair_bucket(hashes: str, x: Column, i: Column) -> Column:
    """Bucket of word ``i``, whose hash is ``x``, and the next one (or the text's end)."""
    after = F.coalesce(F.get(hashes, i + 1), F.lit(0).cast("long"))
    return word_bucket(F.shiftrightunsigned(x, 17).bitwiseXOR(after))


def likeness_model(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the log ratio of each bucket's share among trusted documents and in
    the whole corpus, as an array. Without trusted text every ratio is 0.

    ``trusted`` holds at most ``MAX_TRUSTED`` ids, so it is broadcast. Tasks count their
    buckets before the shuffle, which moves one row for each bucket and task.
    """
    ids = trusted.select(F.col("doc_id").alias("_trusted")).distinct()
    text = pinned(docs.select("doc_id", "text"), "_hashes", word_hashes(F.col("text"))).drop("text")
    known = text.join(F.broadcast(ids), F.col("doc_id") == F.col("_trusted"), "left")
    both = F.concat(F.transform("_hashes", word_bucket), F.transform("_hashes", lambda x, i: pair_bucket("_hashes", x, i)))
    grams = known.select(F.col("_trusted").isNotNull().alias("good"), spread(both).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count_if("good").alias("good"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    every = every.join(counts, "bucket", "left").na.fill(0, ["raw", "good"])
    table = every.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("rows"),
        F.sum("raw").alias("raw"), F.sum("good").alias("good"),
    )

    def ratio(row: Column) -> Column:
        # Half a count more for each bucket keeps unseen ones finite.
        share = (row["raw"] + 0.5) / (F.col("raw") + 0.5 * BUCKETS)
        return F.log((row["good"] / share + PRIOR) / (F.coalesce("good", F.lit(0)) + PRIOR))

    return table.select(F.transform("rows", ratio).alias("ratios"))


def trusted_ids(labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """Ids of at most ``limit`` documents labelled as good, chosen by a hash of the id."""
    good = labels.filter((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id")
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def rate_documents(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add the counts, the score and the verdict of the quality rules to every row.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in repeated
    3-word windows), ``ratio`` and ``kept``. They replace columns of the same names.

    A null, empty or blank text has no words: its counts are 0, its ratio is 0.0 and it
    fails. Repeated rows are rated alike, each on its own. An empty table gives an empty
    result. ``doc_id`` may be null; such a row is never trusted.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept"]
    model = likeness_model(docs, trusted)
    docs = docs.drop(*new)
    hashes, ratios = fresh(docs, "_hashes", "_ratios")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_CHAR))
    df = pinned(docs, hashes, word_hashes(F.col("text"))).withColumn(ratios, model.scalar())
    df = repeat_count(df, hashes, "n_repeat_words")
    n = F.size(hashes).cast("long")

    def both(x: Column, i: Column) -> Column:
        return F.get(ratios, word_bucket(x)) + F.get(ratios, pair_bucket(hashes, x, i))

    total = F.aggregate(F.transform(hashes, both), F.lit(0.0), lambda a, b: a + b)
    df = df.withColumns({
        "n_words": n,
        "word_chars": F.length(F.regexp_replace(text, SEPARATOR_RUN, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "ratio": F.when(n > 0, total / (2 * n)).otherwise(0.0),
    }).drop(hashes, ratios)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    df = df.withColumn("base_failed", failed)
    return df.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio)).select(*docs.columns, *new)
