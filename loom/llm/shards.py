"""Cut a corpus into shards of bounded size by extendible hashing.

Every row gets a 62-bit address from its hash. A directory maps address prefixes to
shards: it starts with as many bits as the corpus needs on average, and only a shard over
the byte limit is split on one more bit, until every shard fits. Adding documents later
splits single shards and leaves the others as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.session import checkpoint_root

ADDRESS_BITS = 62
#: Low bits of the address that tell repeated rows apart.
ROW_BITS = 22
MAX_BYTES = 16 << 20


def prefix(depth: int) -> Column:
    """The first ``depth`` bits of the address."""
    return F.shiftright("address", ADDRESS_BITS - depth)


def addresses(docs: DataFrame) -> DataFrame:
    """``doc_id``, UTF-8 size and address of every row. The upper 40 bits depend on id and
    text alone; rows that are equal in both differ in the lower ones."""
    row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    content = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - ADDRESS_BITS + ROW_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), F.shiftleft(content, ROW_BITS).bitwiseOR(row).alias("address"))


def assign_shards(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``shard`` (its address prefix as a
    string of bits, empty for the only shard) and ``shard_bytes``.

    The sizes are those of the texts in UTF-8; a null text has 0 bytes. A text over the
    limit gets a shard of its own. Null ids are hashed like any value, and repeated rows
    are spread like different ones. An empty table gives an empty result.

    Ids, sizes and addresses are checkpointed once, so that directory and assignment
    agree if an executor is lost. Each round groups only what is in oversized shards.
    """
    checkpoint_root(docs.sparkSession)
    rows = addresses(docs).checkpoint()
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1, total) / max_bytes)))
    first, inside, levels = depth, rows, []
    while True:
        level = inside.groupBy(prefix(depth).alias("bits")).agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("n"))
        level = level.withColumn("split", (F.col("shard_bytes") > max_bytes) & (F.col("n") > 1) & F.lit(depth < ADDRESS_BITS)).checkpoint()
        levels.append(level.filter(~F.col("split")).select(F.lit(depth).alias("depth"), "bits", "shard_bytes"))
        full = level.filter("split").select("bits")
        if full.isEmpty():
            break
        inside = rows.withColumn("bits", prefix(depth)).join(full, "bits", "left_semi").drop("bits")
        depth += 1
    directory = levels[0]
    for level in levels[1:]:
        directory = directory.union(level)
    # A row lies in exactly one shard: that of the first depth at which its prefix isn't split.
    places = F.array(*(F.struct(F.lit(d).alias("depth"), prefix(d).alias("bits")) for d in range(first, depth + 1)))
    placed = rows.select("doc_id", "n_bytes", F.inline(places)).join(directory, ["depth", "bits"])
    name = F.when(F.col("depth") > 0, F.lpad(F.bin("bits"), F.col("depth"), F.lit("0"))).otherwise("")
    return placed.select("doc_id", "n_bytes", name.alias("shard"), "shard_bytes")
