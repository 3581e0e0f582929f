"""Content words of documents, chosen by part of speech.

Per document: lower-case and tokenize, drop repeated tokens keeping the first, tag
each distinct token (lexicon, then suffix rules, then one context rule), and keep the
tokens whose tag is a content tag. Context is the de-duplicated token list, not the
sentence.

Every distinct token becomes a row beside the token before it, so tags need two hash
joins with the lexicon and no window. Spark broadcasts a lexicon that is small enough.
Only jobs that answer per document bring its rows together again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.tags import CONTENT_TAGS, OPEN_CLASS_TAGS, VERB_CONTEXT_TAGS, context_tag, is_content, suffix_tag
from loom.functions.text import word_tokens


def empty_strings() -> Column:
    """An empty array of strings."""
    return F.array().cast("array<string>")


def one_tag_per_word(lexicon: DataFrame) -> DataFrame:
    """The lexicon with one row per word; of several tags the smallest counts."""
    return lexicon.where(F.col("word").isNotNull()).groupBy("word").agg(F.min("tag").alias("tag"))


def distinct_token_array(text: Column) -> Column:
    """Distinct word tokens of the lower-cased text in first-seen order (empty for null)."""
    return F.coalesce(F.array_distinct(word_tokens(text)), empty_strings())


def word_token_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per token: ``doc_id, pos, token``; repeats kept, null texts give none."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.posexplode(word_tokens(F.col(text_col))).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def distinct_token_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and distinct token at its first occurrence: ``doc_id, pos, token``."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.posexplode(distinct_token_array(F.col(text_col))).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def _tagged_tokens(docs: DataFrame, lexicon: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Tagged distinct tokens: ``doc_id, text_hash, pos, token, tag``. The hash tells
    documents apart that share an id."""
    tokens = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        distinct_token_array(F.col(text_col)).alias("tokens"),
    )
    # The second array is one longer: its last row has no token and goes.
    beside = F.arrays_zip(
        F.col("tokens").alias("token"), F.concat(F.array(F.lit(None).cast("string")), "tokens").alias("before")
    )
    rows = tokens.select("doc_id", "text_hash", F.posexplode_outer(beside).alias("pos", "t")).select(
        "doc_id", "text_hash", "pos", "t.token", "t.before"
    )
    words = one_tag_per_word(lexicon)
    tags = words.select(F.col("word").alias("token"), F.col("tag").alias("known_tag"))
    # Suffix rules never give these tags, so only the lexicon's own words matter here.
    verb_context = words.where(F.col("tag").isin(*VERB_CONTEXT_TAGS)).select(
        F.col("word").alias("before"), F.col("tag").alias("tag_before")
    )
    tagged = rows.where(F.col("token").isNotNull()).join(tags, "token", "left").join(verb_context, "before", "left")
    first = F.coalesce(F.col("known_tag"), suffix_tag(F.col("token")))
    return tagged.select("doc_id", "text_hash", "pos", "token", context_tag(first, F.col("tag_before")).alias("tag"))


def pos_tag_rows(docs: DataFrame, lexicon: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """One row per document and distinct token with its tag: ``doc_id, pos, token, tag``."""
    return _tagged_tokens(docs, lexicon, id_col, text_col).drop("text_hash")


def tag_run_rows(
    docs: DataFrame, lexicon: DataFrame, id_col="doc_id", text_col="text", tags: Sequence[str] = CONTENT_TAGS
) -> DataFrame:
    """Tagged distinct tokens cut into maximal runs of kept words and of junk:
    ``doc_id, pos, token, tag, kept, run_id``.

    Copies of a document are numbered once and repeated afterwards."""
    rows = _tagged_tokens(docs, lexicon, id_col, text_col).groupBy("doc_id", "text_hash", "pos", "token", "tag")
    counted = rows.agg(F.count(F.lit(1)).alias("copies")).withColumn("kept", is_content(F.col("tag"), tags))
    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("pos")
    changed = F.coalesce(F.lag("kept").over(in_order) != F.col("kept"), F.lit(False)).cast("bigint")
    numbered = counted.withColumn("changed", changed).withColumn("run_id", F.sum("changed").over(in_order))
    return numbered.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select(
        "doc_id", "pos", "token", "tag", "kept", "run_id"
    )


def content_word_rows(
    docs: DataFrame, lexicon: DataFrame, id_col="doc_id", text_col="text", tags: Sequence[str] = CONTENT_TAGS
) -> DataFrame:
    """The tagged distinct tokens whose tag is one of ``tags``."""
    return pos_tag_rows(docs, lexicon, id_col, text_col).where(is_content(F.col("tag"), tags))


def important_words(
    docs: DataFrame,
    lexicon: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tags: Sequence[str] = CONTENT_TAGS,
) -> DataFrame:
    """Per document: ``doc_id, text_lower, words``; words are the distinct tokens tagged
    with one of ``tags`` in first-seen order, an empty array when there are none."""
    kept = _tagged_tokens(docs, lexicon, id_col, text_col).where(is_content(F.col("tag"), tags))
    found = F.sort_array(F.collect_set(F.struct("pos", "token")))  # a set: copies count once
    words = kept.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        found["token"].alias("words")
    )
    base = docs.select(
        F.col(id_col).alias("doc_id"), F.lower(F.col(text_col)).alias("text_lower"), F.xxhash64(text_col).alias("text_hash")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return base.join(words, same, "left").select(
        "doc_id", "text_lower", F.coalesce(F.col("words"), empty_strings()).alias("words")
    )


def word_doc_freq(important: DataFrame) -> DataFrame:
    """For each important word, the number of documents listing it."""
    return important.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))


def ranked_words(
    docs: DataFrame, lexicon: DataFrame, id_col="doc_id", text_col="text", tags: Sequence[str] = OPEN_CLASS_TAGS
) -> DataFrame:
    """Every word of a document tagged with one of ``tags``, ranked by how much it sets the
    document apart: ``doc_id, word, tf, df, score, rank``.

    The score is the word's count in the document times the logarithm of documents with
    text over documents having the word. Ids of documents must be unique."""
    kept = content_word_rows(docs, lexicon, id_col, text_col, tags).select("doc_id", F.col("token").alias("word"))
    counts = word_token_rows(docs, id_col, text_col).groupBy("doc_id", F.col("token").alias("word"))
    spread = kept.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    words = kept.join(counts.agg(F.count(F.lit(1)).alias("tf")), ["doc_id", "word"]).join(spread, "word")
    total = docs.select(F.count(text_col)).scalar()
    scored = words.withColumn("score", F.round(F.col("tf") * F.log(total / F.col("df")), 6))
    best_first = Window.partitionBy("doc_id").orderBy(F.col("score").desc(), "word")
    return scored.select(
        "doc_id", "word", "tf", "df", "score", F.row_number().over(best_first).cast("int").alias("rank")
    )


def word_collocations(
    docs: DataFrame, lexicon: DataFrame, id_col="doc_id", text_col="text", min_score: float = 10.83
) -> DataFrame:
    """Neighbouring words found together more often than chance would have it, both being
    important words of one document at least: ``first, second, n, score``.

    The score is Dunning's log-likelihood ratio; 10.83 is passed by chance less than once in
    1,000 times. Only pairs that reach it are looked up in the documents' important words."""
    tokens = docs.select(F.col(id_col).alias("doc_id"), word_tokens(F.col(text_col)).alias("t"))
    pairs_in = F.greatest(F.size("t") - 1, F.lit(0))
    beside = F.arrays_zip(F.slice("t", F.lit(1), pairs_in).alias("first"), F.slice("t", F.lit(2), pairs_in).alias("second"))
    pairs = tokens.select("doc_id", F.explode(beside).alias("p")).select("doc_id", "p.first", "p.second")
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n").cast("double")).scalar()
    both = counts.join(counts.groupBy("first").agg(F.sum("n").alias("a")), "first").join(
        counts.groupBy("second").agg(F.sum("n").alias("b")), "second"
    )
    both = both.withColumn("total", total)
    n, a, b, every = (F.col(c).cast("double") for c in ("n", "a", "b", "total"))

    def term(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * every / (row * column))).otherwise(0.0)

    score = 2 * (
        term(n, a, b) + term(a - n, a, every - b) + term(b - n, every - a, b) + term(every - a - b + n, every - a, every - b)
    )
    strong = both.withColumn("score", score).where((n * every > a * b) & (F.col("score") >= min_score))
    kept = content_word_rows(docs, lexicon, id_col, text_col).select("doc_id", "token")
    found = (
        pairs.join(strong, ["first", "second"], "left_semi")
        .join(kept.withColumnRenamed("token", "first"), ["doc_id", "first"], "left_semi")
        .join(kept.withColumnRenamed("token", "second"), ["doc_id", "second"], "left_semi")
    )
    return strong.join(found, ["first", "second"], "left_semi").select("first", "second", "n", "score")


def tag_distribution(tagged_rows: DataFrame, tags: Sequence[str] = CONTENT_TAGS) -> DataFrame:
    """Per tag: tagged tokens, documents having it, and whether it is a content tag.

    Counting per (document, tag) first turns the distinct-document count into a plain
    count of the second aggregation; both aggregations combine partially per task."""
    per_doc = tagged_rows.groupBy("doc_id", "tag").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_doc.groupBy("tag")
        .agg(F.sum("_n").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("docs"))
        .withColumn("kept", is_content(F.col("tag"), tags))
    )


def lexicon_misses(distinct_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct tokens the lexicon lacks: ``token, docs, rule_tag``.

    Distinct tokens are unique per document, so the row count per token is its number
    of documents. They are counted before the lexicon's words go, so a frequent token
    reaches the join as one row."""
    known = lexicon.select(F.col("word").alias("token"))
    return (
        distinct_rows.groupBy("token")
        .agg(F.count(F.lit(1)).alias("docs"))
        .join(known, "token", "left_anti")
        .withColumn("rule_tag", suffix_tag(F.col("token")))
    )

