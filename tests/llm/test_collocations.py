"""Phrase mining against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from loom.llm.collocations import find_collocations

SCHEMA = "doc_id long, text string, lang string, n int, key string"


def plain_collocations(rows: list[tuple], least: int, longest: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        inside = lambda x, y: len(x) < len(y) and any(y[i : i + len(x)] == x for i in range(len(y)))
        found = []
        for phrase, a in frequent.items():
            if not any(inside(phrase, other) and b >= a for other, b in frequent.items()):
                score, k = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize(("block", "shared", "top"), [(1 << 20, 1000, 2000), (50, 0, 2000), (200, 1000, 7)])
def test_collocations_equal_plain_counts(spark, block, shared, top):
    draw = random.Random(block)
    words = "the The new york city of Émile ß日本  x a-b 1".split(" ")
    fixed = ["new york city of", "Émile a-b", "the new york"]
    rows = []
    for i in range(150):
        text = "".join((draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words)) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(draw.randint(0, 40)))
        rows.append((i, text, draw.choice(["en", "en", "de", None, ""]), 1, "k"))
    rows += [(None, None, "en", None, None), (1, "", "fr", 1, None), (2, " .,\n", "fr", 1, None), (3, rows[5][1], "en", 1, None), (3, rows[5][1], "en", 1, None)]
    got = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), 5, 5, top, block, shared)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 5, 5, top)


def test_collocations_of_a_very_long_text(spark):
    row = (1, "big red bus " * 200_000 + "x" * 300_000, "en", 1, "k")
    (best,) = find_collocations(spark.createDataFrame([row], SCHEMA), 199_998, 3).filter("phrase = 'big red bus'").collect()
    assert (best["a"], best["n"]) == (200_000, 600_001)


def test_collocations_of_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
