"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary linear classifier over hashed
byte trigrams predicts each bit. The codeword whose loss, weighted by how well each
classifier does, is smallest names the language; a close second marks the text as
ambiguous. A few wrong bits leave the nearest codeword right.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loom.llm.text import sampled_ids

FEATURES = 2048
#: Labelled documents to learn from, shared evenly by the languages.
MAX_TRAIN = 6000
MARGIN = 0.2
UNKNOWN = "und"
#: Bytes of text handled at once.
BLOCK = 1 << 22

FEATURE_SCHEMA = pa.schema([("language", pa.string()), ("features", pa.binary())])


def trigram_shares(texts: list[str]) -> np.ndarray:
    """Square roots of each text's shares of hashed byte trigrams, a row for each text.

    Letters A-Z count as a-z, digits and ASCII signs as blanks. Long texts are counted
    block by block, so memory doesn't grow with them.
    """
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        for at in range(0, len(data), BLOCK):
            codes = CODES[data[at : at + BLOCK + 2]]
            hashed = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) % FEATURES
            out[row] += np.bincount(hashed, minlength=FEATURES)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1))


CODES = np.arange(256, dtype=np.int32)
CODES[65:91] += 32
CODES[[i for i in range(128) if not chr(i).isalpha()]] = 32
CODES = CODES * 2654435 % 65521  # spreads neighbouring bytes


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of ``n`` languages, far from one another: all
    ways to part up to five languages in two, or the best of many drawn codes."""
    if n <= 5:
        parts = [c for c in itertools.product((1, -1), repeat=n) if c[0] == 1 and len(set(c)) == 2]
        return np.array(parts or [(1,) * n]).T
    draw, best = np.random.default_rng(7), (-1, None)
    for _ in range(300):
        code = draw.choice((-1, 1), size=(n, 10 + 4 * n.bit_length()))
        near = (code @ code.T - 2 * code.shape[1] * np.eye(n)).max()
        if best[1] is None or -near > best[0]:
            best = -near, code
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, score from 0 to 1 and whether the text is ambiguous, for each text."""
        if not self.languages:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        features = trigram_shares([text or "" for text in texts])
        bits = np.hstack([features, np.ones((len(texts), 1), np.float32)]) @ self.weights
        loss = (np.log1p(np.exp(-4 * bits[:, None, :] * self.code[None])) * self.trust).sum(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        order = np.sort(chance, axis=1)
        gap = order[:, -1] - (order[:, -2] if len(self.languages) > 1 else 0)
        out = []
        for text, at, row, lead in zip(texts, chance.argmax(axis=1), chance, gap, strict=True):
            known = text is not None and any(map(str.isalpha, text))
            out.append((self.languages[at], float(row[at]), bool(lead < MARGIN)) if known else (UNKNOWN, 0.0, True))
        return out


def train(labelled: DataFrame, limit: int = MAX_TRAIN) -> LanguageModel:
    """Fit the bit classifiers to rows of ``doc_id``, ``text`` and ``lang``.

    At most ``limit`` documents are used, as many of each language, chosen by a hash of
    their ids; rows without text or language are left out.
    """
    rows = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    languages = sorted(row[0] for row in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0))] * 3)
    ids = sampled_ids(rows, "lang", max(1, limit // len(languages))).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = trigram_shares(batch["text"].to_pylist()).astype(np.float16)
            yield pa.record_batch([batch["lang"], pa.array([row.tobytes() for row in shares], pa.binary())], schema=FEATURE_SCHEMA)

    # The ids are at most ``limit``, so they can be broadcast.
    chosen = rows.select("doc_id", "text", "lang").join(F.broadcast(ids), "doc_id", "left_semi")
    found = chosen.select("text", "lang").mapInArrow(run, from_arrow_schema(FEATURE_SCHEMA)).collect()
    found.sort(key=lambda row: (row["language"], bytes(row["features"])))
    x = np.frombuffer(b"".join(bytes(row["features"]) for row in found), dtype=np.float16).reshape(len(found), FEATURES).astype(np.float32)
    x = np.hstack([x, np.ones((len(found), 1), np.float32)])
    code = codewords(len(languages))
    wanted = code[[languages.index(row["language"]) for row in found]].astype(np.float32)
    square = (x.T @ x).astype(np.float64)
    weights = np.linalg.solve(square + 0.01 * np.eye(len(square)) * max(1, len(found)) / 100, (x.T @ wanted).astype(np.float64))
    right = ((x @ weights > 0) == (wanted > 0)).mean(axis=0)
    return LanguageModel(languages, code, weights.astype(np.float32), np.maximum(2 * right - 1, 0.01))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous``.

    A null text and one without a letter are ``und`` with score 0. Only ``doc_id`` and
    ``text`` are read; repeated rows are answered alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.select("doc_id").schema[0].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                lang, score, unclear = zip(*shared.value.predict(part["text"].to_pylist()), strict=True)
                yield pa.record_batch([part["doc_id"], pa.array(lang), pa.array(score), pa.array(unclear)], names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type.simpleString()}, lang_pred string, score double, ambiguous boolean")
