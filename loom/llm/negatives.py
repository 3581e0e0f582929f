"""Mine hard negatives: rows of another label that are nearly as close to an anchor as
its own.

Scores are exact inner products of whole numbers, found by table look-ups. For each group
of eight dimensions an anchor has a table with the sum of every subset of its eight
numbers. A candidate's numbers are stored bit plane by bit plane, eight dimensions to a
byte; each byte picks one sum, and the planes' sums are shifted and added.

Anchors go through the table in blocks of bounded size, which are all that is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loom.session import work_dir

SCALE = 256
ANCHORS = 1024
ROWS = 1024
#: All subsets of eight things, one in each row.
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)

PACKED_SCHEMA = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("planes", pa.binary())])
NEAR_SCHEMA = pa.schema([("anchor", pa.int32()), ("slot", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def pack_planes(vectors: DataFrame, n_planes: int, n_groups: int) -> DataFrame:
    """The vectors as bit planes of whole numbers, the sign plane first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            sizes = np.diff(lists.offsets.to_numpy())
            numbers = np.zeros((len(sizes), 8 * n_groups), dtype=np.int64)
            numbers[np.arange(8 * n_groups) < sizes[:, None]] = np.floor(lists.flatten().to_numpy() * float(SCALE))
            bits = (numbers[:, None] >> np.arange(n_planes - 1, -1, -1)[:, None]) & 1
            planes = np.packbits(bits.astype(np.uint8), axis=2).reshape(len(sizes), -1)
            yield pa.record_batch([batch["vec_id"], batch["label"], pa.array([p.tobytes() for p in planes], pa.binary())], schema=PACKED_SCHEMA)

    return vectors.mapInArrow(run, from_arrow_schema(PACKED_SCHEMA))


def unpacked(planes: np.ndarray) -> np.ndarray:
    """Whole numbers behind bit planes of shape (rows, planes, groups)."""
    bits = np.unpackbits(planes, axis=2).astype(np.int64)
    weights = 1 << np.arange(planes.shape[1] - 1, -1, -1)
    weights[0] *= -1
    return np.einsum("rpd,p->rd", bits, weights)


def subset_sums(numbers: np.ndarray) -> np.ndarray:
    """Tables of shape (groups, 256, anchors), 32 bits wide if all scores fit."""
    groups = numbers.reshape(len(numbers), -1, 8)
    return np.einsum("sd,agd->gsa", SUBSETS, groups)


def look_up(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of each row (by its planes) and each anchor (by its tables)."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    for plane in range(planes.shape[1]):
        total += total
        for group, table in enumerate(tables):
            part = table.take(planes[:, plane, group], axis=0)
            total = total - part if plane == 0 else np.add(total, part, out=total)
    return total


class Leaders:
    """The ``size`` best rows of each anchor so far: high scores first, then small ids."""

    def __init__(self, anchors: int, size: int):
        self.size, self.least = size, np.full(anchors, np.iinfo(np.int64).min)
        self.rows = np.zeros((3, 0), dtype=np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        row, anchor = np.nonzero(allowed & (scores >= self.least))
        if len(row):
            rows = np.concatenate([self.rows, [anchor, scores[row, anchor], ids[row]]], axis=1)
            rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
            place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
            self.rows = rows[:, place < self.size]
            last = rows[:, place == self.size - 1]
            self.least[last[0]] = last[1]


def nearest(packed: DataFrame, anchors: dict[str, np.ndarray], shape: tuple[int, int], same: bool, size: int) -> DataFrame:
    """For each anchor and slot the best rows of every task, of the anchor's label
    (``same``) or of others; a row's score must lie between the slot's ``low`` and ``high``."""
    shared = packed.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = shared.value
        # The largest score possible tells how wide sums must be.
        most = int(np.abs(given["numbers"]).sum(axis=1).max()) << (shape[0] - 1)
        tables = subset_sums(given["numbers"]).astype(np.int32 if 2 * most < 1 << 31 else np.int64)
        slots = [Leaders(len(given["ids"]), size) for _ in given["low"]]
        own = {label: np.flatnonzero(given["labels"] == label) for label in np.unique(given["labels"])} if same else {}
        own_tables = {label: np.ascontiguousarray(tables[:, :, at]) for label, at in own.items()}
        for batch in batches:
            planes = np.frombuffer(b"".join(batch["planes"].to_pylist()), np.uint8).reshape(batch.num_rows, *shape)
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            for at in range(0, len(ids), ROWS):
                part = slice(at, at + ROWS)
                if not same:
                    scores = look_up(tables, planes[part])
                    for slot, low, high in zip(slots, given["low"], given["high"], strict=True):
                        slot.offer(scores, ids[part], (scores >= low) & (scores <= high) & (labels[part, None] != given["labels"]))
                    continue
                for label, columns in own.items():
                    rows = np.flatnonzero(labels[part] == label) + at
                    scores = np.zeros((len(rows), len(given["ids"])), np.int64)
                    scores[:, columns] = look_up(own_tables[label], planes[rows])
                    allowed = np.zeros(scores.shape, bool)
                    allowed[:, columns] = ids[rows, None] != given["ids"][columns]
                    slots[0].offer(scores, ids[rows], allowed)
        for number, slot in enumerate(slots):
            anchor, score, vec_id = slot.rows
            yield pa.record_batch([anchor.astype(np.int32), np.full(len(anchor), number, np.int32), vec_id, score], schema=NEAR_SCHEMA)

    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    found = packed.mapInArrow(run, from_arrow_schema(NEAR_SCHEMA))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, min_percent: int = 80, max_percent: int = 100, anchors: int = ANCHORS
) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    ``vec_id``. Numbers are scaled by 256 and rounded down. An anchor's positives are the
    best other rows of its label; a positive's negatives are the best rows of other labels
    that score from ``min_percent`` to ``max_percent`` of it. Equal scores go by ``vec_id``.

    Rows with a null in any of the three columns, or with a null or non-finite number,
    take no part. Rows with equal ``vec_id`` count once, by the smallest label. Shorter
    vectors are filled up with zeros. Scores that don't fit in 64 bits are an error. An
    empty table gives an empty result.
    """
    spark, base = vectors.sparkSession, work_dir(vectors.sparkSession, "negatives")
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    plain = plain.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    size, most = plain.agg(F.max(F.size("embedding")), F.max(largest)).first()
    n_groups, n_planes = max(1, -(-(size or 0) // 8)), int(np.ceil(SCALE * (most or 0.0))).bit_length() + 1
    if 2 * n_planes + (8 * n_groups).bit_length() > 63:
        raise ValueError(f"scores of vectors with numbers up to {most} don't fit in 64 bits")
    packed = pack_planes(plain, n_planes, n_groups).groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("row"))
    packed.select("vec_id", "row.*").write.parquet(f"{base}/packed")
    packed = spark.read.parquet(f"{base}/packed")

    chosen = packed.filter(is_anchor)
    n_blocks = -(-chosen.count() // anchors)
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n_blocks:
        return spark.createDataFrame([], out)
    for block in range(n_blocks):
        rows = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).collect()
        if not rows:
            continue
        planes = np.frombuffer(b"".join(r["planes"] for r in rows), np.uint8).reshape(len(rows), n_planes, n_groups)
        given = {"ids": np.array([r["vec_id"] for r in rows]), "labels": np.array([r["label"] for r in rows]), "numbers": unpacked(planes), "low": [None], "high": [None]}
        near = nearest(packed, given, (n_planes, n_groups), True, positives).collect()
        # A slot without a positive takes no score.
        low, high = np.ones((positives, len(rows)), np.int64), np.zeros((positives, len(rows)), np.int64)
        for row in near:
            at = row["rank"] - 1, row["anchor"]
            low[at], high[at] = -(-min_percent * row["score"] // 100), max_percent * row["score"] // 100
        names = spark.createDataFrame(
            [(r["anchor"], r["rank"] - 1, int(given["ids"][r["anchor"]]), r["vec_id"], r["score"]) for r in near],
            "anchor int, slot int, anchor_id long, positive_id long, positive_score long",
        )
        found = nearest(packed, given | {"low": low, "high": high}, (n_planes, n_groups), False, negatives)
        found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(F.broadcast(names), ["anchor", "slot"])
        found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(f"{base}/found")
    return spark.read.schema(out).parquet(f"{base}/found")
