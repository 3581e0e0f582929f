"""Score texts for toxicity after undoing disguised spelling.

A disguised word is read as the output of a noisy channel: digits and signs stand for
letters, letters are repeated or spelled apart. Its lattice of readings is searched by
Viterbi under a character trigram model of the corpus, and the restored words are scored
with weights learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loom.llm.text import sampled_ids, words

#: Letters that a character may stand for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
BETWEEN = "._-~*'"
#: Log chances of the channel: a letter replaced, a sign put in between, a letter doubled.
REPLACED, PUT_IN, DOUBLED = -1.0, -0.5, -1.5
OUTER = "\"'.,;:!?#$%&*()[]{}<>|-_"
ENDS = "\"',;:?#%&"
#: Neighbouring pieces of up to three characters: short words, or one word spelled apart.
PIECE = r"[^\s]{1,3}+[.,;:!?]*+(?!\S)"
PIECES = re.compile(rf"(?<!\S){PIECE}(?: {PIECE})++")
SINGLES = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
#: Labelled documents to learn from, half of them toxic at most.
MAX_TRAIN = 10_000
MIN_DOCS, MIN_RATIO = 12, 12
PREFIXES = (4, 5)
#: Log ratio beyond which more toxic words don't raise the score.
MAX_EVIDENCE = 6
KNOWN_WORDS = 500_000
BLOCK = 1 << 22

LETTER, RUN, TWICE = re.compile(r"[^\W\d_]"), re.compile(r"(.)\1*"), re.compile(r"(.)\1+")
LETTERS = np.zeros(256, dtype=np.int64)
LETTERS[97:123] = LETTERS[65:91] = np.arange(1, 27)


def letter_trigrams(docs: DataFrame) -> np.ndarray:
    """Log chance of each letter after the two before it, over all texts; 0 stands for
    whatever isn't a letter from a to z. Tasks count before the sum, so a few thousand
    numbers leave each of them."""
    schema = pa.schema([("gram", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                data = np.frombuffer(f" {text.as_py() or ''} ".encode("utf-8", "replace"), dtype=np.uint8)
                for at in range(0, len(data), BLOCK):
                    code = LETTERS[data[at : at + BLOCK + 2]]
                    total += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], schema=schema)

    rows = docs.select("text").mapInArrow(run, from_arrow_schema(schema)).groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.full(27**3, 0.1)
    for row in rows:
        counts[row["gram"]] += row["n"]
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(written: str, grams: list) -> list[str]:
    """The likeliest plain words behind a word or behind neighbouring pieces of words.

    A word comes back as it is written, in lower case, and as its lattice reads it. Of
    pieces only the words are returned that blanks had cut.
    """
    core, apart = written.strip(OUTER).lower(), " " in written
    if not apart and core.isalpha() and not TWICE.search(core):
        return [core]
    if not LETTER.search(written):
        return [] if apart else [core]
    # The best reading for each pair of last letters, as a chain from its end to its start.
    paths: dict = {(0, 0): (0.0, None)}
    for m in RUN.finditer(written.lower().lstrip(ENDS).rstrip(f"{ENDS}!")):
        new: dict = {}
        for (a, b), (score, chain) in paths.items():
            for letters, codes, cost in channel(m[1], min(len(m[0]), 3)):
                x, y, total = a, b, score + cost
                for code in codes:
                    total += grams[x][y][code]
                    x, y = y, code
                if (x, y) not in new or total > new[x, y][0]:
                    new[x, y] = total, (chain, letters) if letters else chain
        paths = new
    chain, letters = max(((score + grams[a][b][0], chain) for (a, b), (score, chain) in paths.items()), key=lambda p: p[0])[1], []
    while chain:
        chain, last = chain
        letters.append(last)
    found = "".join(reversed(letters))
    return [w for w in found.split() if len(w) > 3] if apart else [core, found]


@cache
def channel(sign: str, run: int) -> list[tuple[str, list[int], float]]:
    """What ``run`` equal characters may stand for: letters, their numbers and the log chance."""
    if sign == " ":
        return [(" ", [0], 0.0), ("", [], PUT_IN)]
    own = [(sign, 0.0)] if sign.isalpha() else [(c, REPLACED) for c in READINGS.get(sign, "")]
    ways = [(c * n, cost + (n > 1) * DOUBLED * (run > 2)) for c, cost in own for n in ((1,) if run == 1 else (1, 2))]
    if sign in BETWEEN or not own:
        ways.append(("", PUT_IN))
    return [(w, [ord(c) - 96 if "a" <= c <= "z" else 0 for c in w], cost) for w, cost in ways]


def spelled_apart(text: str, ordinary: set[str]) -> set[str]:
    """Neighbouring short pieces, none of them an ``ordinary`` word, and single characters."""
    out = set()
    for run in PIECES.findall(text):
        found: list[str] = []
        for piece in (*run.split(" "), ""):
            if piece and piece.strip(OUTER).lower() not in ordinary:
                found.append(piece)
                continue
            if len(found) > 1:
                joined = " ".join(found)
                out.update([joined], SINGLES.findall(joined))
            found = []
    return out


def features(written: str, grams: list) -> list[str]:
    """Restored words, and the first letters of a word as it is written, which inflected
    forms share. Behind a disguise, other words can begin like that by chance."""
    found = restore(written, grams)
    return [*found, *(f"{word[:n]}-" for word in found[:1] if " " not in written for n in PREFIXES if len(word) > n)]


@dataclass
class ToxicityModel:
    grams: list
    weights: dict[str, float]
    ordinary: set[str] = field(default_factory=set)
    slope: float = 1.0
    offset: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        #: How toxic words begin when doubled letters count once.
        self.heads = tuple({TWICE.sub(r"\1", f.rstrip("-"))[:3] for f in self.weights})

    def weight(self, word: str) -> float:
        if word not in self.known:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            plain = word.strip(OUTER).lower()
            harmless = plain.isalpha() and not TWICE.sub(r"\1", plain).startswith(self.heads)
            self.known[word] = max((self.weights.get(f, 0.0) for f in ([] if harmless else features(word, self.grams))), default=0.0)
        return self.known[word]

    def evidence(self, text: str | None) -> float:
        return sum(map(self.weight, set((text or "").split()) | spelled_apart(text or "", self.ordinary)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * min(self.evidence(text), MAX_EVIDENCE) + self.offset, -30, 30))))


def training_rows(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Up to half of ``limit`` documents of each label, by a hash of the id. Of copies and
    most near copies, which share their smallest 3-word hash, one is taken.

    Labels meet that one hash of each text; whole texts are read again for the chosen
    documents only, and never shuffled."""
    docs = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    labels = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1))
    hashes = F.transform("_words", lambda x, i: F.xxhash64(x, F.get("_words", i + 1), F.get("_words", i + 2)))
    rows = docs.select("doc_id", words(F.col("text")).alias("_words")).select("doc_id", F.array_min(hashes).alias("near"))
    rows = rows.join(labels, "doc_id").groupBy("toxic", "near").agg(F.min("doc_id").alias("doc_id"))
    chosen = labels.join(F.broadcast(sampled_ids(rows, "toxic", limit // 2)), "doc_id", "left_semi")
    return docs.join(F.broadcast(chosen), "doc_id")


def train(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAIN) -> ToxicityModel:
    """Learn from all texts of ``docs`` how words are spelled, and from at most ``limit``
    of those that ``labels`` (``doc_id``, ``toxic``) names which words are toxic."""
    grams = letter_trigrams(docs).tolist()
    schema = pa.schema([("feature", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])
    rows = training_rows(docs, labels, limit).select("toxic", "text").persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist(), strict=True):
                written = set(text.split())
                short = {f"{w} " for w in (word.strip(OUTER).lower() for word in written) if 1 < len(w) < 4}
                found[toxic].update({f for word in written for f in features(word, grams)} | short | {""})
        names = list(found[0] | found[1])
        yield pa.record_batch([pa.array(names, pa.string()), pa.array([found[1][f] for f in names], pa.int64()), pa.array([found[0][f] for f in names], pa.int64())], schema=schema)

    sums = rows.mapInArrow(count, from_arrow_schema(schema)).groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Copies of a word in one text count once. What passes is at most a few words of each text:
    # toxic ones and, marked by a blank, short ones that clean texts have too.
    short = F.endswith("feature", F.lit(" "))
    toxic = (F.col("toxic") >= MIN_DOCS) & (F.col("toxic") > F.col("clean"))
    sums = sums.filter((F.col("feature") == "") | F.when(short, F.col("clean") >= MIN_DOCS).otherwise(toxic))
    table = {row["feature"]: (row["toxic"], row["clean"]) for row in sums.collect()}
    ordinary = {f[:-1] for f in table if f.endswith(" ")}
    bad, good = table.pop("", (0, 0))
    ratio = {f: (t + 0.5) / (bad + 1) * (good + 1) / (c + 0.5) for f, (t, c) in table.items() if not f.endswith(" ")}
    model = ToxicityModel(grams, {f: float(np.log(r)) for f, r in ratio.items() if r >= MIN_RATIO}, ordinary)
    point = pa.schema([("toxic", pa.int64()), ("evidence", pa.float64())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["toxic"].cast(pa.int64()), pa.array([model.evidence(t) for t in batch["text"].to_pylist()], pa.float64())], schema=point)

    points = rows.mapInArrow(weigh, from_arrow_schema(point)).collect()
    rows.unpersist()
    x = np.array([[min(p["evidence"], MAX_EVIDENCE), 1] for p in points]).reshape(-1, 2)
    y, fit = np.array([p["toxic"] for p in points]), np.zeros(2)
    for _ in range(25 if len(points) else 0):  # Newton's method; the small ridge keeps it finite
        chance = 1 / (1 + np.exp(-x @ fit))
        slope = x.T @ (x * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(2)
        fit += np.linalg.solve(slope, x.T @ (y - chance) - 0.1 * fit)
    model.slope, model.offset = map(float, fit)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, from 0 to 1 (likely toxic).

    Null and empty texts get the score of a text without toxic words. Only ``doc_id`` and
    ``text`` are read; repeated rows are scored alike.
    """
    model.known.clear()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text.as_py()) for text in batch["text"]], pa.float64())
            yield pa.record_batch([batch["doc_id"], scores], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
