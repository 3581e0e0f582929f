"""Pack documents into token sequences of a fixed length with little left over.

Texts become token ids that end with a separator; only longer ones are cut. The pieces
are packed by size alone, in rounds: each partition packs its items best-fit, longest
first, and gives out the sequences that are nearly full. The others become the items of
the next round, in fewer partitions, until a round no longer saves anything.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loom.session import checkpoint_root

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
#: Characters that vocabularies keep apart from the letters before them.
MARKS = ".,;:!?#$%&*|"
#: Letters whose normal lower-case form ends with a combining mark. Vocabularies keep
#: that apart from letters and join it to the marks that follow.
SPLIT_LETTERS = "[" + "".join(c for c in map(chr, range(0x30000)) if c.isalpha() and not normalize("NFC", c.lower()).isalpha()) + "]"
#: Free tokens up to which a sequence is given out before the last round.
NEARLY_FULL = 8
ITEMS_PER_TASK = 50_000
#: Text whose words a Python worker looks up together.
CHUNK_BYTES = 8_000_000
#: Distinct words whose ids a Python worker remembers.
KNOWN_WORDS = 1_000_000

PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("ids", pa.binary()),
])
SEQUENCE_SCHEMA = pa.schema([("used", pa.int64()), ("items", pa.list_(pa.struct([("item", pa.int64()), ("length", pa.int64())])))])


def take_runs(values: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[bounds[i]:bounds[i + 1]]`` for every ``i`` of ``index``, one after
    the other, and their own bounds."""
    starts, sizes = bounds[index], np.diff(bounds)[index]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(starts - out[:-1], sizes) + np.arange(out[-1])], out


class WordIds(dict):
    """Token ids of single words as little-endian 32-bit bytes. The vocabulary never joins
    text across white space, so a text's ids are its words' ids in order."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def learn(self, new: list[str]) -> None:
        """Encode words, those of letters only many in one text, which costs far less. Every
        such word has one token that ends a word, its last."""
        plain, other = [], []
        for word in new:
            whole = word.isalpha() and (word.isascii() or not re.search(SPLIT_LETTERS, word))
            (plain if whole else other).append(word)
        for at in range(0, len(plain), 2000):
            part = plain[at : at + 2000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
            stops = (np.flatnonzero(self.ends[ids]) * 4 + 4).tolist()
            if len(stops) != len(part):  # another kind of vocabulary
                other += part
                continue
            data, start = ids.tobytes(), 0
            for word, stop in zip(part, stops, strict=True):
                self[word] = data[start:stop]
                start = stop
        for at in range(0, len(other), 2000):
            part = other[at : at + 2000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self[word] = np.array(found.ids, dtype="<u4").tobytes()

    def runs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct ``words`` and their bounds."""
        texts = words.to_pylist()
        if len(self) + len(texts) > KNOWN_WORDS:
            self.clear()
        self.learn([word for word in texts if word not in self])
        found = [self[word] for word in texts]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        return np.frombuffer(b"".join(found), dtype="<u4"), np.concatenate([[0], np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the bounds of each.

        Every distinct word is looked up once. Words of letters that differ only in ASCII
        capitals or in final marks share an entry; the marks have their own."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        whole = words.dictionary
        core = pc.utf8_rtrim(whole, characters=MARKS)
        letters = pc.and_not(pc.utf8_is_alpha(core), pc.match_substring_regex(core, SPLIT_LETTERS))
        core = pc.if_else(pc.string_is_ascii(core), pc.ascii_lower(core), core)
        core = pc.if_else(letters, core, whole).dictionary_encode()
        marks = pc.if_else(letters, pc.replace_substring_regex(whole, f"^[^{MARKS}]+", ""), "").dictionary_encode()
        ids, bounds = self.runs(pa.concat_arrays([core.dictionary, marks.dictionary]))
        parts = np.stack([core.indices.to_numpy(), marks.indices.to_numpy() + len(core.dictionary)], axis=1)
        ids, bounds = take_runs(ids, bounds, parts.ravel())
        ids, bounds = take_runs(ids, bounds[::2], words.indices.to_numpy())
        return ids, bounds[split.offsets.to_numpy() - split.offsets[0].as_py()]


WORKER: dict[str, WordIds] = {}


def tokenize(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pieces of every document's token ids, at most ``size`` long: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` and, with ``with_ids``, the ids themselves as
    unsigned 32-bit little-endian numbers.

    ``tokenizer`` is the path of a vocabulary file that every executor can read, for a
    tokenizer that splits at white space. A null or empty text is a separator alone.
    """
    step = 4 * size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in WORKER:
            WORKER[tokenizer] = WordIds(tokenizer)
        known, end = WORKER[tokenizer], SEPARATOR_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            texts = pc.fill_null(batch["text"], "")
            # Texts of about CHUNK_BYTES are encoded together.
            chunk = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // CHUNK_BYTES
            for first, last in itertools.pairwise([*np.flatnonzero(np.diff(chunk, prepend=-1)), batch.num_rows]):
                ids, bounds = known.encode(texts[first:last])
                for doc_id, start, stop in zip(batch["doc_id"][first:last].to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    data = ids[start:stop].tobytes() + end
                    for piece, at in enumerate(range(0, len(data), step)):
                        part = data[at : at + step]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            columns = zip(*rows, strict=True) if rows else [[]] * len(PIECE_SCHEMA)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA, strict=True)], schema=PIECE_SCHEMA)

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(run, from_arrow_schema(PIECE_SCHEMA))


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Positions of the items in each sequence. Longest first, each item goes where it
    leaves the least room."""
    free: list[int] = []  # distinct amounts of room, ascending
    open_bins: dict[int, list[list[int]]] = {}
    out = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        at = bisect_left(free, lengths[item])
        if at < len(free):
            room = free[at]
            used = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], free[at]
        else:
            room, used = size, []
            out.append(used)
        used.append(item)
        room -= lengths[item]
        if room:
            if room not in open_bins:
                insort(free, room)
                open_bins[room] = []
            open_bins[room].append(used)
    return out


def pack(items: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row of ``item`` (a unique number) and ``length`` (1 to ``size``) to a
    sequence: ``item``, ``sequence_id`` and the ``offset`` in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        found = best_fit([row["used"] for row in rows], size)
        yield pa.RecordBatch.from_pylist([
            {"used": sum(rows[i]["used"] for i in members), "items": [x for i in members for x in rows[i]["items"]]} for members in found
        ], SEQUENCE_SCHEMA)

    checkpoint_root(items.sparkSession)
    schema = from_arrow_schema(SEQUENCE_SCHEMA)
    lengths = F.array(F.struct(F.col("item").cast("long").alias("item"), F.col("length").cast("long").alias("length")))
    bins = items.select(F.col("length").cast("long").alias("used"), lengths.alias("items"))
    done, left = bins.filter(F.col("used") >= size), bins.filter(F.col("used") < size)
    count = left.count()
    while count:
        tasks = -(-count // ITEMS_PER_TASK)
        packed = left.repartition(tasks).mapInArrow(run, schema).checkpoint()
        left = packed.filter(F.col("used") < size - NEARLY_FULL)
        now = left.count()
        if tasks == 1 or now > 0.9 * count:
            done = done.union(packed)
            break
        done, count = done.union(packed.filter(F.col("used") >= size - NEARLY_FULL)), now
    numbered = done.select(F.monotonically_increasing_id().alias("sequence_id"), "items")
    placed = numbered.select("sequence_id", F.posexplode("items").alias("place", "part"))
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("part.length").over(before), F.lit(0).cast("long"))
    return placed.select(F.col("part.item").alias("item"), "sequence_id", offset.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces: the columns of ``tokenize`` with
    ``sequence_id`` and ``offset``, one row for each piece.

    Every row of ``docs`` is packed, repeated ones and null ids too; other columns than
    ``doc_id`` and ``text`` aren't read. An empty table gives an empty result. Ordered by
    ``sequence_id`` and ``offset``, the ids are the sequences.
    """
    checkpoint_root(docs.sparkSession)
    pieces = tokenize(docs, tokenizer, size, with_ids).withColumn("item", F.monotonically_increasing_id()).checkpoint()
    placed = pieces.join(pack(pieces.select("item", "length"), size), "item").drop("item")
    return placed if with_ids else placed.drop("ids")
