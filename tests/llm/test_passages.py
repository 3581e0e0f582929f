"""Removal of repeated passages against plain window look-ups."""

import random

import pytest

from loom.llm.passages import SuffixAutomaton, drop_repeated_passages

SCHEMA = "doc_id long, text string, start string, key int, n_words string"


def plain_cut(rows: list[tuple], size: int) -> list[tuple]:
    """Kept text, words and removed words of each row, by looking every window up."""
    first: dict[tuple, int] = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - size + 1) if doc_id is not None else ():
            window = tuple(words[i : i + size])
            first[window] = min(doc_id, first.get(window, doc_id))
    out = []
    for doc_id, text in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - size + 1) if doc_id is not None else ():
            if first[tuple(words[i : i + size])] < doc_id:
                gone.update(range(i, i + size))
        out.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def made_up_rows(seed: int) -> list[tuple]:
    """Texts from a few words that share passages, with copies, repeats and odd rows."""
    draw = random.Random(seed)
    word = lambda: draw.choice("a b c d e f g h ä".split())
    passages = [[word() for _ in range(draw.randint(5, 40))] for _ in range(6)]
    rows = []
    for doc_id in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.5 else [word() for _ in range(draw.randint(0, 15))] for _ in range(draw.randint(1, 6))]
        rows.append((doc_id * 3 - 20, draw.choice([" ", "\n", "\t "]).join(w for p in parts for w in p)))
    rows += [(500, rows[3][1]), (501, rows[3][1]), (501, rows[3][1]), (501, rows[4][1]), (None, rows[3][1]), (None, None)]
    return rows + [(502, None), (503, ""), (504, " \n"), (505, "a"), (506, "a " * 3000), (507, "a " * 2000 + "b"), (508, "x" * 50_000)]


@pytest.mark.parametrize(("seed", "size", "stretches"), [(1, 10, 4000), (2, 10, 2), (3, 7, 1), (4, 1, 4000)])
def test_passages_equal_window_lookups(spark, seed, size, stretches):
    rows = made_up_rows(seed)
    df = spark.createDataFrame([(i, t, "s", 1, "n") for i, t in rows], SCHEMA)
    got = drop_repeated_passages(df.repartition(3), size, stretches)
    assert got.columns == ["doc_id", "text", "start", "key", "n_words", "n_removed"]
    found = [(r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in got.collect()]
    order = lambda r: (r[0] is not None, *[str(x) for x in r])
    assert sorted(found, key=order) == sorted(plain_cut(rows, size), key=order)


def test_passages_of_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_automaton_gives_longest_matches():
    draw = random.Random(5)
    texts = [[draw.randint(0, 2) for _ in range(draw.randint(0, 25))] for _ in range(12)]
    known = SuffixAutomaton()
    for text in texts[:-1]:
        known.add(text)
    runs = {tuple(t[i:j]) for t in texts[:-1] for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    probe = texts[-1] + [7] + texts[0]
    longest = [max((n for n in range(1, i + 2) if tuple(probe[i + 1 - n : i + 1]) in runs), default=0) for i in range(len(probe))]
    assert list(known.matches(probe)) == longest
