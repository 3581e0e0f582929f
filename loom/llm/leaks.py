"""Find benchmark items inside training documents.

Items and documents are compared as sets of hashed 5-word shingles. Items are partitioned
by size, and each partition keeps as many minimum hashes of an item as its largest item
needs: so many that a document holding the wanted share of the item's shingles can't miss
all of them, however long it is. Only documents with such a hash are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.llm.text import fresh, pinned, spread, word_hashes
from loom.session import work_dir

SHINGLE_WORDS = 5
MIN_SHARE_PERCENT = 80
#: Item shingles that are broadcast at once, 16 bytes each; more take more passes.
MAX_BROADCAST = 1_000_000


def with_shingles(df: DataFrame, out: str) -> DataFrame:
    """Add the hashed shingles of the lower-cased text. A text of one to four words is a
    single shingle; one without words has none."""
    (hashes,) = fresh(df, "_hashes")
    df = pinned(df, hashes, word_hashes(F.lower("text")))
    n = F.size(hashes)
    full = F.transform(hashes, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, SHINGLE_WORDS))))
    # What runs past the end of a short text is null and doesn't change its hash.
    return df.withColumn(out, F.slice(full, 1, F.greatest(n - SHINGLE_WORDS + 1, F.least(n, F.lit(1))))).drop(hashes)


def item_shingles(benchmark: DataFrame) -> DataFrame:
    """``item_id``, its number of distinct shingles, each ``shingle``, and whether that is
    one of the minimum hashes the item is searched by."""
    items = with_shingles(benchmark.select("item_id", "text"), "shingles")
    items = items.groupBy("item_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("shingles")))).alias("shingles"))
    size = F.size("shingles")
    # Sizes from one power of two to the next are a partition.
    largest = F.expr("shiftleft(1, length(bin(size(shingles)))) - 1")
    needed = largest - F.ceil(largest * F.lit(MIN_SHARE_PERCENT) / 100) + 1
    return items.select("item_id", size.alias("n_item"), F.posexplode_outer("shingles").alias("place", "shingle"), needed.alias("needed")).select(
        "item_id", "n_item", "shingle", (F.col("place") < F.col("needed")).alias("searched")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item of which it holds at least 80 % of the distinct
    shingles: ``doc_id``, ``item_id``, ``n_shared``, ``n_item``.

    Items without words are in no document; items of one to four words are found only in
    documents that consist of the same words. Rows with one ``doc_id`` (null too) count
    as one document, and items with one ``item_id`` as one item. Other columns than the
    ids and texts aren't read. Either table may be empty.

    Items are broadcast in blocks of bounded size. The few documents that share a minimum
    hash are written to the shared folder, so that Spark knows their size and chooses how
    to join them with the texts.
    """
    spark = docs.sparkSession
    base = work_dir(spark, "leaks")
    item_shingles(benchmark).write.parquet(f"{base}/items")
    items = spark.read.parquet(f"{base}/items")
    blocks = max(1, -(-items.count() // MAX_BROADCAST))

    def block(k: int) -> DataFrame:
        return F.broadcast(items.filter(F.pmod(F.xxhash64("item_id", F.col("shingle")), F.lit(blocks)) == k))

    def hits(texts: DataFrame, only: Column) -> DataFrame:
        found = [texts.join(block(k).filter(only), "shingle") for k in range(blocks)]
        out = found[0]
        for more in found[1:]:
            out = out.union(more)
        return out

    shingles = with_shingles(docs.select("doc_id", "text"), "shingles").select("doc_id", spread("shingles").alias("shingle"))
    hits(shingles, F.col("searched")).select("doc_id").distinct().write.parquet(f"{base}/found")
    found = spark.read.parquet(f"{base}/found").withColumnRenamed("doc_id", "found_id")
    near = docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left_semi")
    near = with_shingles(near, "shingles").select("doc_id", spread(F.array_distinct("shingles")).alias("shingle"))
    shared = hits(near, F.lit(True)).groupBy("doc_id", "item_id").agg(
        F.count_distinct("shingle").alias("n_shared"), F.first("n_item").cast("long").alias("n_item"), F.bool_or("searched").alias("searched")
    )
    return shared.filter(100 * F.col("n_shared") >= MIN_SHARE_PERCENT * F.col("n_item")).drop("searched")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``find_leaks`` reports."""
    base = work_dir(docs.sparkSession, "leaked")
    find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct().write.parquet(base)
    leaked = docs.sparkSession.read.parquet(base)
    (name,) = fresh(docs, "leaked_id")
    leaked = leaked.withColumnRenamed("leaked_id", name)
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked[name]), "left_anti")
