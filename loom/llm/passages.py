"""Remove passages that an earlier document has too, found with suffix automata.

A passage is a window of ``min_words`` neighbouring words. Each window is keyed by the
smallest hash among the short grams in it, so equal windows have equal keys, and
neighbouring windows mostly share one. Only keys that occur twice go on. The stretches of
text under one key are a reference shard: in order of ``doc_id`` each stretch is streamed
through the suffix automaton of those before it, and wherever the match is long enough,
an earlier document has the passage. Then the stretch joins the automaton.

A shard is as large as the number of different stretches under its key. Where a short
gram stands in very many different surroundings, the windows themselves become the keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loom.llm.hashing import mixed, run_numbers, word_numbers
from loom.llm.text import fresh
from loom.session import work_dir

MIN_WORDS = 50
#: Different stretches that one automaton takes.
SHARD_STRETCHES = 4_000

PLACE = [("doc_id", pa.int64()), ("text_hash", pa.int64())]
STRETCH_SCHEMA = pa.schema([*PLACE, ("key", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])
SHARD_SCHEMA = pa.schema([("key", pa.int64()), *PLACE, ("start", pa.int32()), ("words", pa.binary())])
RANGE_SCHEMA = pa.schema([*PLACE, ("start", pa.int32()), ("stop", pa.int32())])
KEPT_SCHEMA = pa.schema([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


class SuffixAutomaton:
    """All runs of neighbouring words in the texts added so far."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.sizes = [-1], [0]

    def state(self, steps: dict[int, int], link: int, size: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.sizes.append(size)
        return len(self.sizes) - 1

    def target(self, at: int, word: int) -> int:
        """The state behind ``word``, split off if it also stands for longer runs."""
        old = self.steps[at][word]
        if self.sizes[old] == self.sizes[at] + 1:
            return old
        new = self.state(self.steps[old].copy(), self.links[old], self.sizes[at] + 1)
        self.links[old] = new
        while at >= 0 and self.steps[at].get(word) == old:
            self.steps[at][word] = new
            at = self.links[at]
        return new

    def add(self, words: Iterable[int]) -> None:
        last = 0
        for word in words:
            at = last
            if word in self.steps[at]:
                last = self.target(at, word)
                continue
            last = self.state({}, 0, self.sizes[at] + 1)
            while at >= 0 and word not in self.steps[at]:
                self.steps[at][word] = last
                at = self.links[at]
            if at >= 0:
                self.links[last] = self.target(at, word)

    def matches(self, words: Iterable[int]) -> Iterator[int]:
        """For each word, how many words up to it stand together in an added text."""
        at = length = 0
        for word in words:
            while at and word not in self.steps[at]:
                at = self.links[at]
                length = self.sizes[at]
            if word in self.steps[at]:
                at, length = self.steps[at][word], length + 1
            yield length


def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def stretches(numbers: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Key, content, first window and number of windows of each stretch of a text. The
    keys are the smallest grams of about two fifths of a window's words."""
    size = max(1, 2 * min_words // 5)
    grams, windows = run_numbers(numbers, size), run_numbers(numbers, min_words)
    if not len(windows):
        return windows, windows, windows, windows
    width, least, span = min_words - size + 1, grams, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    keys = np.minimum(least[: len(windows)], least[width - span :][: len(windows)])
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    # A repeated gram can be the key of a long run. Parts of up to min_words windows are
    # told apart by their first and last one.
    counts = np.diff(np.append(starts, len(windows)))
    parts = -(-counts // min_words)
    inside = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + inside * min_words
    counts = np.diff(np.append(starts, len(windows)))
    ends = windows[starts] * np.uint64(3) + windows[starts + counts - 1] * np.uint64(5)
    return keys[starts], mixed(ends + counts.astype(np.uint64)), starts, counts


def find_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(word_numbers(text.as_py().encode()), min_words) for text in batch["text"]]
            sizes = [len(f[0]) for f in found]
            columns = [np.repeat(batch[name].to_numpy(), sizes) for name in ("doc_id", "text_hash")]
            for i, kind in enumerate((np.int64, np.int64, np.int32, np.int32)):
                part = np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.uint64)
                columns.append(part.view(kind) if i < 2 else part.astype(kind))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, STRETCH_SCHEMA, strict=True)], schema=STRETCH_SCHEMA)

    return docs.mapInArrow(run, from_arrow_schema(STRETCH_SCHEMA))


def cut_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """The words of the stretches named in column ``wanted``; those under a crowded key are
    cut into windows, each under its own hash and without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"], batch["wanted"].to_pylist(), strict=True):
                numbers, rows = word_numbers(text.as_py().encode()), []
                windows = run_numbers(numbers, min_words).view(np.int64) if any(w["crowded"] for w in wanted) else None
                for w in wanted:
                    start, stop = w["start"], w["start"] + w["windows"]
                    if w["crowded"]:
                        rows += [(key, doc_id, text_hash, start + i, None) for i, key in enumerate(windows[start:stop].tolist())]
                    else:
                        rows.append((w["key"], doc_id, text_hash, start, numbers[start : stop + min_words - 1].tobytes()))
                yield table(rows, SHARD_SCHEMA)

    return docs.mapInArrow(run, from_arrow_schema(SHARD_SCHEMA))


def match_shards(shards: DataFrame, min_words: int) -> DataFrame:
    """Ranges of words that stand in an earlier document's stretch under the same key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc_id, known, waiting = None, None, SuffixAutomaton(), []
        for batch in batches:
            rows: list[tuple] = []
            for now, doc, text_hash, start, data in zip(*(batch[name].to_pylist() for name in SHARD_SCHEMA.names), strict=True):
                if now != key:
                    key, doc_id, known, waiting = now, doc, SuffixAutomaton(), []
                elif doc != doc_id:
                    for words in waiting:
                        known.add(words)
                    doc_id, waiting = doc, []
                words = np.frombuffer(data, dtype=np.int64).tolist()
                waiting.append(words)
                stop = -1
                for end, length in enumerate(known.matches(words) if len(known.sizes) > 1 else (), start + 1):
                    if length >= min_words:
                        if stop == end - 1:
                            rows[-1] = (doc, text_hash, rows[-1][2], end)
                        else:
                            rows.append((doc, text_hash, end - min_words, end))
                        stop = end
            yield table(rows, RANGE_SCHEMA)

    dealt = shards.repartition("key").sortWithinPartitions("key", "doc_id", "text_hash", "start")
    return dealt.mapInArrow(run, from_arrow_schema(RANGE_SCHEMA))


def repeated_ranges(docs: DataFrame, min_words: int = MIN_WORDS, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """Ranges of words (``start``, ``stop``) of each ``doc_id`` and ``text_hash`` that are
    covered by windows an earlier document has; they may overlap.

    Equal stretches are known by their content, so only the first document with each goes
    through an automaton, and all later ones lose it whole. ``docs`` has ``doc_id``,
    ``text_hash`` and ``text``, none of them null.
    """
    spark, base = docs.sparkSession, work_dir(docs.sparkSession, "passages")
    find_stretches(docs, min_words).write.parquet(f"{base}/stretches")
    every = spark.read.parquet(f"{base}/stretches")
    shared = every.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    every.join(shared, "key").write.parquet(f"{base}/shared")
    shared = spark.read.parquet(f"{base}/shared")

    place = F.struct("doc_id", "text_hash", "start", "windows")
    shared.groupBy("key", "content").agg(F.min(place).alias("first")).write.parquet(f"{base}/first")
    first = spark.read.parquet(f"{base}/first")
    later = shared.join(first, ["key", "content"]).filter(F.col("doc_id") > F.col("first.doc_id"))
    later = later.select("doc_id", "text_hash", "start", (F.col("start") + F.col("windows") + min_words - 1).alias("stop"))

    crowds = first.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    wanted = first.join(crowds, "key").select("first.*", "key", (F.col("n") > shard_stretches).alias("crowded"))
    wanted = wanted.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("key", "start", "windows", "crowded")).alias("wanted"))
    cut_stretches(docs.join(wanted, ["doc_id", "text_hash"]), min_words).write.parquet(f"{base}/shards")
    shards = spark.read.parquet(f"{base}/shards")
    matched = match_shards(shards.filter("words is not null"), min_words)

    windows = shards.filter("words is null")
    holders = windows.groupBy("key").agg(F.min("doc_id").alias("holder"), F.count("*").alias("n")).filter("n > 1")
    windows = windows.join(holders, "key").filter("doc_id > holder").select("doc_id", "text_hash", "start", (F.col("start") + min_words).alias("stop"))
    return later.union(matched).union(windows)


@F.arrow_udf(from_arrow_schema(KEPT_SCHEMA))
def keep_words(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    """The words of each text outside its ranges, how many it had, and how many went."""
    kept, sizes, gone = [], [], []
    for text, start, stop in zip(texts, starts, stops, strict=True):
        words = (text.as_py() or "").encode().split()
        sizes.append(len(words))
        if start.is_valid:
            cover = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(cover, start.values.to_numpy(), 1)
            np.add.at(cover, stop.values.to_numpy(), -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()]
        kept.append(b" ".join(words).decode())
        gone.append(sizes[-1] - len(words))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())], fields=list(KEPT_SCHEMA))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """``docs`` with ``text`` cut down to the words that stay, joined by single blanks,
    and with ``n_words`` and ``n_removed`` (they replace columns of the same names).

    A word goes if it lies in ``min_words`` neighbouring words that also stand in a
    document with a smaller ``doc_id``; what counts are the texts as they came in. Nulls
    and empty texts become empty ones without words. Rows without ``doc_id`` stay whole
    and take nothing from others. Rows with equal ``doc_id`` take nothing from each other.
    An empty table gives an empty result.
    """
    text_hash, ranges, result = fresh(docs, "text_hash", "_ranges", "_result")
    df = docs.withColumn(text_hash, F.xxhash64("text"))
    plain = df.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_hash).alias("text_hash"), "text")
    own_id, own_hash = fresh(df, "_own_id", "_own_hash")
    found = repeated_ranges(plain, min_words, shard_stretches).groupBy(F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash))
    found = found.agg(F.collect_set(F.struct("start", "stop")).alias(ranges))
    df = df.join(found, (df["doc_id"] == found[own_id]) & (df[text_hash] == found[own_hash]), "left")
    df = df.withColumn(result, keep_words("text", F.col(f"{ranges}.start"), F.col(f"{ranges}.stop")))
    keep = [F.col(f"{result}.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return df.select(*keep, f"{result}.n_words", f"{result}.n_removed")
