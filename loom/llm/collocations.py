"""Find phrases whose words stand together far more often than by chance.

The method is set-oriented mining. Occurrences are persisted as a relation sorted by
piece and position. Phrases of one length are joined with those that start one word
later in the same piece, the groups are counted, and only occurrences of frequent groups
go on to the next length. The relation is kept in blocks of about half a million words, so the
join by adjacent position is a merge inside a block; counts meet in one row per group and
block.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loom.llm.hashing import mixed, run_numbers, word_numbers
from loom.session import work_dir

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2_000
BLOCK_WORDS = 1 << 19
#: Bytes of a text that are cut into words at once.
PART = 1 << 20
#: Frequent groups that every block gets as a whole; above, each gets only its own.
SHARED_KEYS = 1_000_000
PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
#: Codes of what isn't a word: nothing between two blanks, and the end of a piece.
NOTHING, END = 0, 1

BLOCK_SCHEMA = pa.schema([
    ("block", pa.int64()), ("lang", pa.string()), ("n", pa.int64()), ("codes", pa.binary()),
    ("keys", pa.binary()), ("words", pa.list_(pa.string())),
])
COUNT_SCHEMA = pa.schema([("key", pa.int64()), ("block", pa.int64()), ("n", pa.int64())])
PHRASE_SCHEMA = pa.schema([
    ("key", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("first", pa.list_(pa.int64())),
    ("rest", pa.list_(pa.int64())), ("inside", pa.list_(pa.int64())),
])


def parts(text: str) -> Iterator[bytes]:
    """The text in lower case with a line end behind each piece, cut between words if long."""
    data, at = text.encode().lower().translate(PLAIN), 0
    while at < len(data):
        stop = data.find(b" ", at + PART)
        yield data[at : stop if stop >= 0 else len(data)].replace(b"\n", b" \n ")
        at = stop if stop >= 0 else len(data)


def occurrences(docs: DataFrame, block_words: int) -> DataFrame:
    """Blocks of word occurrences of one language each, in order of piece and position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[str, tuple[dict, list]] = {}
        sizes: dict[str, int] = defaultdict(int)
        number = TaskContext.get().partitionId() << 32

        def closed(lang: str) -> pa.RecordBatch:
            nonlocal number
            (known, codes), number = open_blocks.pop(lang), number + 1
            codes, words = np.concatenate(codes), list(known)[2:]
            keys = word_numbers(b" ".join(words)) ^ np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
            row = [number, lang, int((codes != END).sum()), zlib.compress(codes, 1), mixed(keys).tobytes(), pa.array(words, pa.binary()).cast(pa.string())]
            del sizes[lang]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, BLOCK_SCHEMA, strict=True)], schema=BLOCK_SCHEMA)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                if lang not in open_blocks:
                    known = defaultdict()
                    known.default_factory = known.__len__
                    known[b""], known[b"\n"] = NOTHING, END
                    open_blocks[lang] = known, []
                known, codes = open_blocks[lang]
                for part in parts(text.as_py()):
                    found = np.fromiter(map(known.__getitem__, part.split(b" ")), np.int32)
                    codes.append(found[found != NOTHING])
                    sizes[lang] += len(codes[-1])
                codes.append(np.array([END], np.int32))
                if sizes[lang] >= block_words:
                    yield closed(lang)
        for lang in list(open_blocks):
            yield closed(lang)

    plain = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    return plain.mapInArrow(run, from_arrow_schema(BLOCK_SCHEMA))


def unpacked(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a block's words, which are packed so that tasks hold little at once,
    and the keys of its different words."""
    codes = zlib.decompress(batch["codes"][i].as_buffer())
    return np.frombuffer(codes, np.int32), np.frombuffer(batch["keys"][i].as_buffer(), np.uint64)


def phrase_keys(codes: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Key of the phrase of ``size`` words that starts at each place; 0 where a piece ends
    before it does."""
    each = np.append(np.zeros(2, np.uint64), keys)[codes]
    if size == 1:
        return each
    ends = np.append(0, np.cumsum(codes == END))
    out = np.zeros(len(codes), np.uint64)
    if len(codes) >= size:
        out[: len(codes) - size + 1] = np.where(ends[size:] == ends[:-size], run_numbers(each, size), np.uint64(0))
    return out


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def longer_counts(blocks: DataFrame, size: int) -> DataFrame:
    """Count the phrases of ``size`` words in each block: those of one word less that are
    ``frequent``, joined with the frequent ones that start at the next place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch["block"].to_pylist()):
                codes, keys = unpacked(batch, i)
                if size > 1:
                    frequent = np.sort(batch["frequent"][i].values.to_numpy().view(np.uint64))
                    shorter = among(phrase_keys(codes, keys, size - 1), frequent)
                    starts = np.append(shorter[:-1] & shorter[1:], False)
                else:
                    starts = codes != END
                found = phrase_keys(codes, keys, size)[starts]
                found, n = np.unique(found[found != 0], return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(np.full(len(n), block)), pa.array(n)], schema=COUNT_SCHEMA)

    return blocks.mapInArrow(run, from_arrow_schema(COUNT_SCHEMA))


def spell_phrases(blocks: DataFrame, max_words: int) -> DataFrame:
    """The words of each block's own phrases (``frequent``), with the keys of both parts of
    every cut and of the shorter phrases inside."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, lang in enumerate(batch["lang"].to_pylist()):
                codes, keys = unpacked(batch, i)
                words, wanted = batch["words"][i].values, np.sort(batch["frequent"][i].values.to_numpy().view(np.uint64))
                by_size = {size: phrase_keys(codes, keys, size) for size in range(1, max_words + 1)}
                rows = []
                for size in range(2, max_words + 1):
                    places = np.flatnonzero(among(by_size[size], wanted))
                    found, first = np.unique(by_size[size][places], return_index=True)
                    for key, at in zip(found.view(np.int64).tolist(), places[first].tolist(), strict=True):
                        part = lambda start, n, at=at: int(by_size[n][at + start].view(np.int64))
                        rows.append({
                            "key": key, "lang": lang, "phrase": " ".join(words[int(c) - 2].as_py() for c in codes[at : at + size]),
                            "first": [part(0, k) for k in range(1, size)], "rest": [part(k, size - k) for k in range(1, size)],
                            "inside": [part(k, n) for n in range(2, size) for k in range(size - n + 1)],
                        })
                yield pa.RecordBatch.from_pylist(rows, PHRASE_SCHEMA)

    return blocks.mapInArrow(run, from_arrow_schema(PHRASE_SCHEMA))


def with_own(blocks: DataFrame, groups: DataFrame, shared_keys: int) -> DataFrame:
    """Blocks with the keys of their own groups as ``frequent``. Up to ``shared_keys`` keys go
    to the blocks, which then stay where they are; more are joined with shuffled blocks."""
    own = groups.groupBy("block").agg(F.collect_list("key").alias("frequent"))
    return blocks.join(F.broadcast(own) if groups.count() <= shared_keys else own, "block")


def find_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, block_words: int = BLOCK_WORDS, shared_keys: int = SHARED_KEYS
) -> DataFrame:
    """The ``top`` phrases of each ``lang``: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at punctuation and line ends, and A-Z count as a-z. A phrase
    has 2 to ``max_words`` words and stands ``a >= min_count`` times in pieces. Its weakest
    cut, into parts found ``l`` and ``r`` times, gives the score ``1000 * a * n / (l * r)``,
    rounded down, where ``n`` is the language's number of words. Phrases inside a longer
    one that is as frequent are left out.

    A null language counts as ``und``; null and empty texts have no words. Repeated rows
    count each time. Other columns aren't read. An empty table gives an empty result.
    """
    spark, base = docs.sparkSession, work_dir(docs.sparkSession, "collocations")
    occurrences(docs, block_words).write.parquet(f"{base}/blocks")
    blocks, frequent = spark.read.parquet(f"{base}/blocks"), []
    relation = blocks.select("block", "codes", "keys")
    for size in range(1, max_words + 1):
        if frequent:
            last = frequent[-1]
            if last.count() <= shared_keys:
                known = relation.withColumn("frequent", last.agg(F.collect_list("key")).scalar())
            else:
                own = counts.join(last, "key", "left_semi").groupBy("block").agg(F.collect_list("key").alias("frequent"))
                known = relation.join(own, "block")
        else:
            known = relation
        counts = longer_counts(known, size)
        groups = counts.groupBy("key").agg(F.sum("n").alias("n"), F.min("block").alias("block")).filter(F.col("n") >= min_count)
        groups.write.parquet(f"{base}/frequent-{size}")
        frequent.append(spark.read.parquet(f"{base}/frequent-{size}"))

    spell_phrases(with_own(blocks, reduce(DataFrame.union, frequent[1:]), shared_keys), max_words).write.parquet(f"{base}/phrases")
    totals = reduce(DataFrame.union, frequent).select("key", F.col("n").cast("decimal(19,0)").alias("n"))
    words = blocks.groupBy("lang").agg(F.sum("n").cast("decimal(19,0)").alias("n"))
    phrases = spark.read.parquet(f"{base}/phrases").join(totals.withColumnRenamed("n", "a"), "key")

    covered = phrases.select(F.explode("inside").alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    cuts = phrases.join(words, "lang").select("key", "lang", "phrase", "a", "n", F.posexplode(F.arrays_zip("first", "rest")).alias("cut", "part"))
    cuts = cuts.select("*", F.col("part.first").alias("first"), F.col("part.rest").alias("rest")).drop("part")
    cuts = cuts.join(totals.select(F.col("key").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(totals.select(F.col("key").alias("rest"), F.col("n").alias("r")), "rest")
    cuts = cuts.withColumn("score", F.expr("(1000 * a * n) div (l * r)"))
    scored = cuts.groupBy("key", "lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    scored = scored.join(covered, "key", "left").filter("longer is null or longer < a").select("lang", "phrase", "a", "n", "worst.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", *(F.col(c).cast("long").alias(c) if c != "phrase" else c for c in ("rank", "phrase", "a", "l", "r", "n", "score")))
