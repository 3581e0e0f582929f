"""Watches a topic of session records for accounts that log in from new addresses.

The stream's state holds when each account was first seen at each address. A late record
can only lower that time, so a correction reaches the table like any other change, and
the flags read from it don't depend on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loom.operators.sessions import address_sightings, new_addresses
from loom.sources.tables import KeyedTable
from loom.streaming.batches import AVAILABLE_NOW


def earliest(rows: DataFrame, group) -> DataFrame:
    """One row per ``group`` (account and address) with the first time."""
    return rows.groupBy(*group).agg(F.min("first_seen").alias("first_seen"))


def known_addresses(path: str) -> KeyedTable:
    """The table at ``path`` of when each account was first seen at each address."""
    return KeyedTable(path, ["account", "addr"], earliest, "account string, addr string, first_seen timestamp")


def watch_addresses(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at ``path`` current with a stream of topic records.

    A restart with the same checkpoint goes on with all that was known. Each micro-batch
    stores only the pairs that are new or corrected."""
    first = address_sightings(records).groupBy("account", "addr").agg(F.min("audit_time").alias("first_seen"))
    table = known_addresses(path)
    writer = first.writeStream.outputMode("update").foreachBatch(lambda batch, number: table.merge(batch, number))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def read_new_addresses(spark: SparkSession, path: str) -> DataFrame:
    """Every address that an account used after others, as of the last micro-batch."""
    return new_addresses(known_addresses(path).read(spark))
