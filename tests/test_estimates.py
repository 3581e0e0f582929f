"""Estimate jobs against exact brute-force answers computed here, and the trained
tagger against held-out gold tags, at sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from loom.functions.audit import audit_time, epoch_floor
from loom.operators import audit as audit_ops
from loom.operators.topics import record_values
from loom.plans import audit, tagging, videos
from loom.plans.videos import _records as video_records


def within(est, exact, rel):
    return abs(est - exact) <= rel * exact


def test_distinct_failed_accounts(spark, sf001):
    got = {r["hour"]: r["accounts"] for r in audit.distinct_failed_accounts_approx(spark, sf001).collect()}
    rows = audit_ops.failed_login_accounts(spark.read.parquet(f"{sf001}/audit_records.parquet"))
    exact = {
        r["hour"]: r["n"]
        for r in rows.where(F.col("account") != "")
        .groupBy(epoch_floor(F.col("ts"), 3600).alias("hour"))
        .agg(F.count_distinct("account").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(within(got[h], exact[h], 0.05) for h in exact)


def test_heavy_hitter_accounts(spark, sf001):
    got = {r["account"]: r["failures"] for r in audit.heavy_hitter_accounts_approx(spark, sf001).collect()}
    rows = audit_ops.failed_login_accounts(spark.read.parquet(f"{sf001}/audit_records.parquet")).where(
        F.col("account") != ""
    )
    exact = {r["account"]: r["n"] for r in rows.groupBy("account").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    assert {a for a, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[a] >= 0.005 * total and within(n, exact[a], 0.1) for a, n in got.items())


def rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_delay_quantiles(spark, sf001):
    got = audit.audit_ingest_delay_quantiles(spark, sf001).collect()
    recs = record_values(spark.read.parquet(f"{sf001}/audit_records.parquet")).withColumn(
        "a", audit_time(F.col("line"))
    ).where(F.col("a").isNotNull())
    delays = recs.select(
        "partition", F.floor((F.unix_micros("ts") - F.unix_micros("a")) / 1000).alias("d")
    ).groupBy("partition").agg(F.collect_list("d").alias("ds"))
    exact = {r["partition"]: r["ds"] for r in delays.collect()}
    for r in got:
        ds = exact[r["partition"]]
        assert r["records"] == len(ds)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            assert rank_ok(ds, r[col], q)


def test_view_quantiles(spark, sf001):
    got = videos.category_view_quantiles_approx(spark, sf001).collect()
    views = video_records(spark, sf001).where(F.col("views").isNotNull()).groupBy("category_id").agg(
        F.collect_list("views").alias("vs")
    )
    exact = {r["category_id"]: r["vs"] for r in views.collect()}
    assert {r["category_id"] for r in got} == set(exact)
    for r in got:
        vs = exact[r["category_id"]]
        assert r["records"] == len(vs)
        assert rank_ok(vs, r["p50_views"], 0.5) and rank_ok(vs, r["p90_views"], 0.9)


def test_trained_tagger_held_out_accuracy(spark, sf001):
    predicted = tagging.pos_tagger_train(spark, sf001)
    gold = tagging.held_out(spark.read.parquet(f"{sf001}/tagged_words.parquet"))
    joined = gold.join(predicted.withColumnRenamed("tag", "predicted"), ["sentence_id", "pos"], "left")
    assert predicted.count() == gold.count()
    assert joined.where(F.col("predicted").isNull()).count() == 0
    right = joined.where(F.col("predicted") == F.col("tag")).count()
    assert right >= 0.9 * gold.count()


def test_rule_learning_improves_accuracy(spark, sf001):
    rules = tagging.tag_rule_learning(spark, sf001).orderBy("rank").collect()
    assert rules
    acc = [r["accuracy"] for r in rules]
    assert acc == sorted(acc)
    base = tagging.tagger_accuracy(spark, sf001).agg(F.sum("correct") / F.sum("tokens")).first()[0]
    assert acc[0] > base


def test_trained_tagger_tags_copied_rows_once(spark, sf001, tmp_path):
    words = spark.read.parquet(f"{sf001}/tagged_words.parquet")
    copies = tagging.held_out(words).limit(3).unionByName(words.limit(3))
    words.unionByName(copies).write.parquet(str(tmp_path / "tagged_words.parquet"))
    predicted = tagging.pos_tagger_train(spark, str(tmp_path))
    assert predicted.count() == predicted.dropDuplicates(["sentence_id", "pos"]).count()
    assert predicted.count() == tagging.held_out(words).count()
