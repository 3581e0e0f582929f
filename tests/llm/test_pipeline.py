"""The whole preparation of a small corpus, with odd rows among its documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs a vocabulary")
def test_pipeline_packs_what_every_stage_keeps(spark, sf0001, scratch_dir):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    first = docs.limit(1)
    odd = [first.withColumn("doc_id", F.lit(2_000_000 + i)).withColumn("text", F.lit(t).cast("string")) for i, t in enumerate((None, "", " \n\t "))]
    for part in (copies, *odd):
        docs = docs.unionByName(part.select(*docs.columns))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")

    packed = corpus_pipeline.run(spark, scratch_dir)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and max(ids) < 1_000_000
    room = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("stop"))
    assert room.filter("n > 4096 or n != stop").count() == 0
