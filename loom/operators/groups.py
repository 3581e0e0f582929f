"""Connected groups of linked values, and attack sources grouped by them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.functions.audit import epoch_floor, token_value
from loom.session import work_dir


def connected_groups(links: DataFrame, within: Sequence[str]) -> DataFrame:
    """The smallest value that each linked value reaches: ``*within, a, b``, where ``b``
    is that smallest value. Smallest values themselves have no row.

    ``links`` has ``a`` and ``b`` beside the columns ``within``, whose values are separate
    worlds. Each round hangs all neighbours of a value on its smallest one, first the
    larger neighbours, then the smaller; the number of links never grows, and the rounds
    needed grow with the logarithm of a group's size. Each round is written to the
    shared folder, where a lost executor can't take it away."""
    spark, base, keys = links.sparkSession, work_dir(links.sparkSession, "groups"), [*within, "a"]
    ordered = links.where("a != b").select(*within, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, number = None, 0
    while True:
        ordered.write.parquet(f"{base}/{number}")
        ordered = spark.read.parquet(f"{base}/{number}")
        now = ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*within, "a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return ordered
        before, number = now, number + 1
        both = ordered.union(ordered.select(*within, F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(*keys).agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, keys).select(*within, F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy(*keys).agg(F.min("b").alias("least"))
        smaller = larger.join(least, keys).where("b != least").select(*within, F.col("b").alias("a"), F.col("least").alias("b"))
        ordered = smaller.union(least.select(*within, "a", F.col("least").alias("b"))).distinct()


def attack_source_groups(failures: DataFrame) -> DataFrame:
    """Source addresses grouped by common accounts within an hour: ``hour, addr,
    group_addr, addresses, accounts``.

    ``failures`` are failed logins with ``ts, account, line``. Each account links its
    addresses to the smallest of them, so links are as many as addresses tried, however
    many share an account. Unknown addresses and empty accounts are left out."""
    tried = failures.select(epoch_floor(F.col("ts"), 3600).alias("hour"), "account", token_value(F.col("line"), "addr").alias("addr"))
    tried = tried.where("account != '' and addr not in ('', '?')").distinct()
    path = f"{work_dir(failures.sparkSession, 'tried')}/pairs"
    tried.write.parquet(path)
    tried = failures.sparkSession.read.parquet(path)
    accounts = tried.groupBy("hour", "account").agg(F.min("addr").alias("b"))
    links = tried.join(accounts, ["hour", "account"]).select("hour", F.col("addr").alias("a"), "b")
    roots = connected_groups(links, ["hour"]).select("hour", F.col("a").alias("addr"), F.col("b").alias("root"))

    group = F.coalesce("root", "addr").alias("group_addr")
    members = tried.select("hour", "addr").distinct().join(roots, ["hour", "addr"], "left").select("hour", "addr", group)
    owned = accounts.withColumnRenamed("b", "addr").join(roots, ["hour", "addr"], "left").groupBy("hour", group).agg(F.count(F.lit(1)).alias("accounts"))
    sizes = members.groupBy("hour", "group_addr").agg(F.count(F.lit(1)).alias("addresses")).join(owned, ["hour", "group_addr"])
    return members.join(sizes, ["hour", "group_addr"]).select("hour", "addr", "group_addr", "addresses", "accounts")
