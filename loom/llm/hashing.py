"""Numbers for words and for runs of words, computed for whole texts at once."""

from __future__ import annotations

import hashlib

import numpy as np

#: Characters hashed at once.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15

draw = np.random.default_rng(2024)
FOLDED = draw.integers(0, 1 << 64, 256, dtype=np.uint64)
EXACT = FOLDED.copy()
FOLDED[65:91] = FOLDED[97:123]  # A-Z count as a-z
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def powers(base: int) -> np.ndarray:
    """Powers of ``base`` from 0 to ``BLOCK``, modulo 2^64."""
    factors = np.full(BLOCK + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSES = powers(BASE), powers(pow(BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_numbers(text: bytes, folded: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, the same in capitals if ``folded``. Words are what
    stands between blanks and the control characters 9 to 13."""
    codes = FOLDED if folded else EXACT
    data, out, at = np.frombuffer(text, dtype=np.uint8), [], 0
    while at < len(data):
        part = data[at : at + BLOCK]
        if at + BLOCK < len(data):
            gaps = np.flatnonzero(BLANK[part])
            if len(gaps):
                part = part[: gaps[-1] + 1]
            else:  # a word that is longer than a block
                stop = at + BLOCK + int(np.argmax(np.append(BLANK[data[at + BLOCK :]], True)))
                word = text[at:stop].lower() if folded else text[at:stop]
                out.append(np.frombuffer(hashlib.blake2b(word, digest_size=8).digest(), dtype=np.uint64))
                at = stop
                continue
        inside = np.concatenate([[False], ~BLANK[part], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, stop = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[part] * POWERS[: len(part)], dtype=np.uint64)])
        out.append(mixed((sums[stop] - sums[start]) * INVERSES[start] + (stop - start).astype(np.uint64)))
        at += len(part)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def run_numbers(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbours, put together from runs of 1, 2, 4, ... of them."""

    def joined(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        return left[: len(right)] * np.uint64(pow(BASE, step, 1 << 64)) + right

    if len(numbers) < size:
        return np.zeros(0, np.uint64)
    part, step, whole, length = numbers, 1, None, 0
    while step <= size:
        if size & step:
            whole = part if whole is None else joined(whole, part[length:], step)
            length += step
        part, step = joined(part, part[step:], step), 2 * step
    return mixed(whole[: len(numbers) - size + 1])
