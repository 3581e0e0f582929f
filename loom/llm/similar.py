"""Group documents whose sets of 5-word shingles are alike, by vertical partitioning.

All shingles have one global order, that of their hashes, which is cut into fragments.
The first shingle of a document in each fragment is a key: two documents with a Jaccard
similarity of 0.8 agree in each key with about that chance or more, so sharing under a
quarter of 32 keys has a chance near 1e-11, and none for short texts. Only documents that
share a quarter of their keys with others go on. They meet at every second key, which two
of them miss with a chance near 1e-11 again; texts too short to have all keys use each one.
Where they meet, overlaps are counted for one fragment after the other and summed for each
pair, and pairs at or over the threshold are linked.

Equal sets are one class from the start, and each task reports a spanning tree of the
links it finds, so a group of thousands of copies never becomes millions of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loom.llm.hashing import mixed, word_numbers
from loom.llm.text import fresh
from loom.session import checkpoint_root, work_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
FRAGMENT_BITS = 5
#: Members of a bucket that are compared in one task; larger buckets are cut into parts
#: of this size and every two parts meet in a task of their own.
MEMBERS = 1500
FACTORS = np.random.default_rng(5).integers(0, 1 << 64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingle hashes in order. A text of one to four words is one shingle."""
    numbers = word_numbers((text or "").encode("utf-8", "replace"), folded=True)
    n = min(SHINGLE_WORDS, len(numbers))
    if not n:
        return numbers
    count = len(numbers) - n + 1
    total = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        total += numbers[k : k + count] * FACTORS[k]
    return np.unique(mixed(total))


def links(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever of the sets is connected, each to the smallest id."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(max(ids), min(ids))] if 100 * both >= MIN_PERCENT * (sizes.sum() - both) else []
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    # Shingles of many sets are counted fragment by fragment, rare ones pair by pair.
    common = np.flatnonzero(often > 16)
    place = np.full(len(often), -1)
    place[common] = np.arange(len(common))
    for first in range(0, len(common), 1024):
        inside = (place[column] >= first) & (place[column] < first + 1024)
        part = np.zeros((len(sets), min(1024, len(common) - first)), dtype=np.float32)
        part[rows[inside], place[column[inside]] - first] = 1
        overlap += part @ part.T
    rare = (often[column] > 1) & (often[column] <= 16)
    order = np.argsort(column[rare], kind="stable")
    a, c = rows[rare][order], column[rare][order]
    for step in range(1, 16):
        same = c[step:] == c[:-step]
        if not same.any():
            break
        np.add.at(overlap, (a[:-step][same], a[step:][same]), 1)
        np.add.at(overlap, (a[step:][same], a[:-step][same]), 1)
    alike = 100 * overlap >= MIN_PERCENT * (sizes[:, None] + sizes[None] - overlap)
    out, left = [], np.ones(len(sets), dtype=bool)
    for seed in np.argsort(ids):
        if left[seed]:
            left[seed] = False
            front = np.array([seed])
            while len(front):
                front = np.flatnonzero(alike[front].any(axis=0) & left)
                left[front] = False
                out += [(ids[i], ids[seed]) for i in front]
    return out


SET_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()), ("keys", pa.list_(pa.int64()))])
FULL_SCHEMA = pa.schema([("id", pa.int64()), ("shingles", pa.binary())])
LINK_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and keys of each document's set."""
    bounds = np.arange(1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            found = shingle_set(text.as_py())
            at = np.unique(np.searchsorted(found, bounds))
            keys = found[at[at < len(found)]].view(np.int64)
            rows.append((doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), keys))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, SET_SCHEMA, strict=True)], schema=SET_SCHEMA)


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).tobytes() for text in batch["text"]]
        yield pa.record_batch([batch["id"].cast(pa.int64()), pa.array(sets, pa.binary())], schema=FULL_SCHEMA)


def link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket; rows come ordered by bucket."""
    now, members = None, {}

    def found() -> pa.RecordBatch:
        pairs = links(list(members), list(members.values())) if len(members) > 1 else []
        return pa.record_batch([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], schema=LINK_SCHEMA)

    for batch in batches:
        for bucket, number, shingles in zip(batch["bucket"].to_pylist(), batch["id"].to_pylist(), batch["shingles"], strict=True):
            if bucket != now:
                yield found()
                now, members = bucket, {}
            members[number] = np.frombuffer(shingles.as_py(), dtype=np.uint64)
    yield found()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and the smallest id that links lead to, for every id in ``edges`` (a, b).

    Each round takes the smallest label around and then the label's own label, so long
    chains shrink fast. Every round is checkpointed.
    """
    both = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("label")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        new = labels.join(near, labels["id"] == near["a"]).select("id", "label", F.least("label", "near").alias("new"))
        jump = labels.select(F.col("id").alias("at"), F.col("label").alias("there"))
        new = new.join(jump, new["new"] == jump["at"], "left").select("id", "label", F.least("new", "there").alias("new")).checkpoint()
        labels = new.select("id", F.col("new").alias("label"))
        if new.filter("new != label").isEmpty():
            return labels


def group_similar(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links of similarity 0.8 or more lead to.

    Words are cut at ASCII white space and A-Z count as a-z. A null, empty or blank text
    has no shingles and no links; shorter texts than five words match only their equals.
    Rows with a null ``doc_id`` are left without a component and link nothing. Repeated
    rows are copies of one another. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    base = work_dir(spark, "similar")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    plain.mapInArrow(describe, from_arrow_schema(SET_SCHEMA)).write.parquet(f"{base}/sets")
    sets = spark.read.parquet(f"{base}/sets")
    known = sets.filter("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("same").agg(F.min("doc_id").alias("id"))
    classes.write.parquet(f"{base}/classes")
    classes = spark.read.parquet(f"{base}/classes")

    first = known.join(classes.select(F.col("id").alias("doc_id"), "same"), ["doc_id", "same"]).dropDuplicates(["doc_id", "same"])
    keys = first.select(F.col("doc_id").alias("id"), F.size("keys").alias("n_keys"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    near = keys.join(shared, "key", "left_semi")
    near.write.parquet(f"{base}/near")
    near = spark.read.parquet(f"{base}/near")
    enough = near.groupBy("id", "n_keys").agg(F.count("*").alias("n")).filter("4 * n >= n_keys").select("id")
    enough.write.parquet(f"{base}/enough")
    enough = spark.read.parquet(f"{base}/enough")
    second = F.shiftrightunsigned("key", 64 - FRAGMENT_BITS) % 2 == 0
    near = near.join(enough, "id", "left_semi").filter((F.col("n_keys") < 1 << FRAGMENT_BITS) | second).select("id", "key")

    # Buckets with the same members need only one comparison.
    buckets = near.groupBy("key").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("who")).filter("n > 1")
    buckets = buckets.groupBy("n", "who").agg(F.min("key").alias("key"))
    parts = F.ceil(F.col("n") / MEMBERS).cast("int")
    member = near.join(buckets, "key").select("id", "key", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"))
    member = member.select("id", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    member = member.select("id", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"))

    texts = plain.join(enough, plain["doc_id"] == enough["id"]).select("id", "text").dropDuplicates(["id"])
    full = texts.mapInArrow(whole_sets, from_arrow_schema(FULL_SCHEMA))
    met = member.join(full, "id").repartition("bucket").sortWithinPartitions("bucket")
    edges = met.select("bucket", "id", "shingles").mapInArrow(link_buckets, from_arrow_schema(LINK_SCHEMA))
    labels = components(edges)
    labelled = classes.join(labels, "id", "left").select("same", F.coalesce("label", "id").alias("component_id"))
    out = sets.join(labelled, "same", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest
    id; documents without words or id all stay. Of repeated rows one stays."""
    (later,) = fresh(docs, "_later")
    groups = group_similar(docs)
    gone = groups.filter("doc_id != component_id").select(F.col("doc_id").alias(later)).distinct()
    kept = docs.join(gone, docs["doc_id"] == gone[later], "left_anti")
    twice = groups.filter("n_shingles > 0 and doc_id is not null").groupBy("doc_id").count().filter("count > 1")
    if twice.isEmpty():
        return kept
    (text_hash,) = fresh(docs, "_text_hash")
    return kept.withColumn(text_hash, F.xxhash64("text")).dropDuplicates(["doc_id", text_hash]).drop(text_hash)
