"""Session jobs and connected groups against plain Python, with late records and restarts.

All records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from loom.operators.groups import connected_groups
from loom.operators.sessions import login_risks, missing_serials
from loom.streaming.addresses import read_new_addresses, watch_addresses
from loom.streaming.batches import run_to_end
from tests.test_streams import stage

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"
NOW = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def start(offset, second, account, addr, serial=1, node="h1"):
    line = f"node={node} type=USER_START msg=audit({1772400000 + second}.000:{serial}): ses=7 msg='op=open acct={account} addr={addr} res=success'"
    return (None, bytearray(line.encode()), "sessions", 0, offset, NOW, 0)


def topic_stream(spark, folder):
    reader = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return reader.option("maxFilesPerTrigger", 1).parquet(folder)


def test_a_late_record_corrects_which_address_is_new(spark, scratch_dir):
    src, out, cp = (os.path.join(scratch_dir, d) for d in ("in", "out", "cp"))
    stage(spark, src, 0, [start(1, 100, '"amy"', "10.0.0.1"), start(2, 90_000, "amy", "10.0.0.2")], SCHEMA)
    run_to_end(watch_addresses(topic_stream(spark, src), out, cp))
    assert [(r["addr"], r["known_addresses"]) for r in read_new_addresses(spark, out).collect()] == [("10.0.0.2", 1)]
    # After a restart: an earlier use of the second address, a third address, and a copy.
    late = [start(3, 50, "amy", "10.0.0.2"), start(4, 200_000, "amy", "10.0.0.3"), start(2, 90_000, "amy", "10.0.0.2"), start(5, 1, "bob", "?")]
    stage(spark, src, 1, late, SCHEMA)
    run_to_end(watch_addresses(topic_stream(spark, src), out, cp))
    got = sorted((r["addr"], r["known_addresses"]) for r in read_new_addresses(spark, out).collect())
    assert got == [("10.0.0.1", 1), ("10.0.0.3", 2)]


def test_missing_serials_across_chunks(spark):
    draw = random.Random(4)
    serials = sorted({draw.randint(1, 400) for _ in range(150)} | {5_000})
    rows = [start(i, i, "amy", "10.0.0.1", serial) for i, serial in enumerate(serials)]
    got = missing_serials(spark.createDataFrame(rows + rows[:9], SCHEMA), chunk=10).collect()
    expected = [(a + 1, b - 1, b - a - 1) for a, b in zip(serials, serials[1:], strict=False) if b > a + 1]
    assert sorted((r["first_missing"], r["last_missing"], r["missing"]) for r in got) == expected


def plain_roots(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for world, a, b in links:
        low, high = sorted([find((world, a)), find((world, b))])
        root[high] = low
    return sorted((x[0], x[1], find(x)[1]) for x in list(root) if find(x) != x)


def test_connected_groups_equal_union_find(spark):
    draw = random.Random(1)
    chain = [(1, f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [(2, "hub", f"s{i}") for i in range(50)]
    loose = [(draw.randint(1, 2), f"n{draw.randint(0, 80)}", f"n{draw.randint(0, 80)}") for _ in range(70)]
    links = chain + star + loose + loose[:5] + [(3, "alone", "alone")]
    draw.shuffle(links)
    got = connected_groups(spark.createDataFrame(links, "world int, a string, b string"), ["world"])
    assert sorted(map(tuple, got.collect())) == plain_roots(links)
    assert connected_groups(spark.createDataFrame([], "world int, a string, b string"), ["world"]).count() == 0


def test_login_risks_match_the_shares_of_other_logins(spark):
    draw = random.Random(4)
    rows = [start(i, draw.randrange(80_000), draw.choice(("amy", "bob")), draw.choice(("10.0.0.1",) * 5 + ("10.0.0.2", "?")), node=draw.choice(("h1", "h2"))) for i in range(60)]
    rows += [start(60, 5, "eve", "10.0.0.9"), rows[3]]
    got = {r["offset"]: r for r in login_risks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 61 and got[60]["risk"] == 0.0
    for r in got.values():
        others = [o for o in got.values() if o["account"] == r["account"]]
        want = 0.0
        for trait in ("node", "addr", "hour") if len(others) > 1 else ():
            values = [o[trait] for o in others]
            want -= math.log((values.count(r[trait]) - 0.5) / (len(values) - 1 + 0.5 * (len(set(values)) + 1)))
        assert math.isclose(r["risk"], want, abs_tol=1e-9)
