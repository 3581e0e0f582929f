"""Hard-negative mining against plain inner products."""

import math
import random

import pytest
from pyspark.sql import functions as F

from loom.llm.negatives import mine_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank int"


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    good = {}
    for vec_id, label, numbers, *_ in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0), reverse=True):
        if None not in (vec_id, label, numbers) and all(x is not None and math.isfinite(x) for x in numbers):
            good[vec_id] = label, [math.floor(256 * x) for x in numbers]
    out = []
    for anchor in (i for i in good if i % 10 == 0):
        label, numbers = good[anchor]
        scored = sorted((-sum(a * b for a, b in zip(numbers, other, strict=False)), i, own) for i, (own, other) in good.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(anchor, positive, rank, s[1], -p, -s[0]) for rank, s in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize(("seed", "anchors", "size"), [(1, 1024, 12), (2, 7, 3), (3, 1, 1000.0)])
def test_negatives_equal_plain_scores(spark, seed, anchors, size):
    draw = random.Random(seed)
    big = size if size > 100 else 1
    rows = [(i * 2, draw.randint(0, 2), [big * draw.randint(-8, 8) / 8 for _ in range(int(size) if size < 100 else 9)], "s", 1) for i in range(120)]
    rows += [rows[0], rows[0], rows[5], (None, 1, [1.0], "s", 1), (7, None, [1.0], "s", 1), (9, 1, None, "s", 1), (11, 1, [1.0, None], "s", 1)]
    rows += [(13, 1, [float("nan")], "s", 1), (15, 1, [float("inf")], "s", 1), (17, 1, [], "s", 1), (19, 2, [0.5], None, None), (-30, 1, [0.3] * 3, "s", 1)]
    got = mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, anchors=anchors)
    expected = plain_negatives(rows)
    assert expected and sorted(map(tuple, got.collect())) == expected


def test_negatives_of_no_rows_and_of_too_large_numbers(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    with pytest.raises(ValueError, match="64 bits"):
        mine_negatives(spark.createDataFrame([(1, 1, [1e30], "s", 1)], SCHEMA), F.lit(True))
