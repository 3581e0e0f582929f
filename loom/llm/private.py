"""Find personal data in texts: patterns for what has a fixed form, and a conditional
random field for what only shape and neighbours give away.

The field is a linear chain over white-space tokens. Its features are word shapes, sizes
and the words before; it is trained from a small labelled table and decoded by Viterbi
for many windows at once. Only tokens with a digit or an at sign can be private, so only
they and their neighbours are decoded.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

KINDS = ("email", "ip", "card", "phone", "secret", "account")
TAGS = ("other", *KINDS)
#: Tokens before a candidate that its window holds.
BEFORE = 2

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word with a digit or an at sign. It is tried once for each word, at its start.
CANDIDATE = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
VALUE = re.compile(r"[A-Za-z0-9_+/-]{6,}|[0-9][0-9 ./-]*[0-9]")
#: What a number without a country code may consist of, and how many digits it has.
LOCAL_PHONE, LOCAL_DIGITS = re.compile(r"\(?[0-9][0-9 ()./-]*[0-9]"), range(9, 16)
MAILBOX = re.compile(r"[^\s@<>()\"',;:]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """E-mail addresses, IPv4 addresses, card numbers and phone numbers, by kind and then
    position. Each pattern takes time in proportion to the text."""
    out, last = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < m.start():
            out.append(("email", start, m.end()))
            last = m.end()
    # A long run of digits has as many digits as it likes: compare lengths before values.
    out += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def shape(word: str) -> str:
    """Capitals as A, other letters as a, digits as 9, runs shortened to one."""
    marks = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", word[:64])
    return re.sub(r"(.)\1+", r"\1", re.sub(r"\d", "9", marks))


def token_features(words: list[str], at: int) -> list[str]:
    word = words[at]
    core = word.strip("\"'.,;:!?#*$%&()[]|")
    digits = sum(map(str.isdigit, core))
    back = [re.sub(r"[^a-z]+$", "", w[-40:].lower()) for w in words[max(0, at - BEFORE) : at]][::-1]
    mixed = "mixed" if re.fullmatch(r"(?=.*[a-zA-Z])(?=.*[0-9])[A-Za-z0-9_+/-]{12,}", core.rpartition("=")[2].strip("\"'")) else "plain"
    return [
        "bias", f"shape {shape(core)[:12]}", f"digits {min(digits, 20)}", f"size {min(len(core), 40) // 4}", mixed,
        f"digit {digits > 0}", f"only {core.isdigit()}", *(f"{i} back {w}" for i, w in enumerate(back)), f"start {at == 0}", f"enclosed {word[0] == '(' and word[-1] == ')'}",
    ]


class ShapeTagger:
    """A linear-chain conditional random field over ``token_features``."""

    def __init__(self, sentences: list[list[tuple[str, str]]], rounds: int = 200):
        """Fit to sentences of (word, tag) pairs by gradient ascent on the likelihood."""
        feats = [[token_features([w for w, _ in s], i) for i in range(len(s))] for s in sentences]
        self.index = {f: i + 1 for i, f in enumerate(sorted({f for s in feats for t in s for f in t}))}
        self.weights = np.zeros((len(self.index) + 1, len(TAGS)))
        self.steps = np.zeros((len(TAGS), len(TAGS)))
        ids, there = self.padded(feats)
        gold = np.zeros(there.shape, dtype=int)
        for row, s in enumerate(sentences):
            gold[row, : len(s)] = [TAGS.index(t) for _, t in s]
        one = np.eye(len(TAGS))[gold] * there[..., None]
        both = there[:, 1:] * there[:, :-1]
        pairs = np.einsum("nti,ntj,nt->ij", one[:, :-1], one[:, 1:], both)
        speed = [np.full_like(self.weights, 1e-8), np.full_like(self.steps, 1e-8)]
        for _ in range(rounds):
            single, double = self.chances(ids, there)
            up = np.zeros_like(self.weights)
            np.add.at(up, ids, (one - single)[:, :, None, :])
            for value, rise, seen in ((self.weights, up - 0.05 * self.weights, speed[0]), (self.steps, pairs - double - 0.05 * self.steps, speed[1])):
                seen += rise**2
                value += 0.5 * rise / np.sqrt(seen)
            self.weights[0] = 0

    def padded(self, feats: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers by window, token and place, 0 for none; and which tokens exist."""
        size, width = max(map(len, feats)), 12
        ids, there = np.zeros((len(feats), size, width), dtype=int), np.zeros((len(feats), size))
        for row, tokens in enumerate(feats):
            there[row, : len(tokens)] = 1
            for at, names in enumerate(tokens):
                ids[row, at, : len(names)] = [self.index.get(f, 0) for f in names]
        return ids, there

    def chances(self, ids: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's chance of each tag, and the expected count of each pair of tags."""
        emit, size = self.weights[ids].sum(axis=2), ids.shape[1]
        fore, back = [emit[:, 0]], [np.zeros_like(emit[:, 0])]
        for t in range(1, size):
            into = np.logaddexp.reduce(fore[-1][:, :, None] + self.steps, axis=1) + emit[:, t]
            fore.append(np.where(there[:, t, None] > 0, into, fore[-1]))
            s = size - t
            onto = np.logaddexp.reduce(self.steps + (emit[:, s] + back[-1])[:, None, :], axis=2)
            back.append(np.where(there[:, s, None] > 0, onto, back[-1]))
        back = back[::-1]
        total = np.logaddexp.reduce(fore[-1], axis=1)[:, None]
        single = np.stack([np.exp(a + b - total) for a, b in zip(fore, back, strict=True)], axis=1) * there[..., None]
        double = np.zeros_like(self.steps)
        for t in range(1, size):
            joint = fore[t - 1][:, :, None] + self.steps + (emit[:, t] + back[t])[:, None, :] - total[..., None]
            double += (np.exp(joint) * there[:, t, None, None]).sum(axis=0)
        return single, double

    def decode(self, windows: list[list[str]]) -> list[list[str]]:
        """The likeliest tags of each window. Windows of like length are decoded together."""
        out: list[list[str]] = [[] for _ in windows]
        order = sorted(range(len(windows)), key=lambda i: len(windows[i]))
        for at in range(0, len(order), 256):
            rows = order[at : at + 256]
            ids, there = self.padded([[token_features(windows[i], t) for t in range(len(windows[i]))] for i in rows])
            emit = self.weights[ids].sum(axis=2)
            shut = np.array([[not CANDIDATE.match(w) for w in windows[i]] + [True] * (ids.shape[1] - len(windows[i])) for i in rows])
            emit[shut, 1:] = -1e9
            best, origins = emit[:, 0], []
            for t in range(1, ids.shape[1]):
                ways = best[:, :, None] + self.steps
                origins.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + emit[:, t]
            path = [best.argmax(axis=1)]
            for origin in reversed(origins):
                path.append(np.take_along_axis(origin, path[-1][:, None], axis=1)[:, 0])
            for row, tags in zip(rows, np.stack(path[::-1], axis=1), strict=True):
                out[row] = [TAGS[t] for t in tags[: len(windows[row])]]
        return out


def labelled_sentences(seed: int = 11) -> list[list[tuple[str, str]]]:
    """A small labelled table. All names, numbers and keys in it are made up by rule."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    key = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    word = lambda: "".join(draw.choice(("ka", "lo", "mi", "ten", "ra", "s", "vo", "er")) for _ in range(draw.randint(1, 5)))
    out = []
    for _ in range(60):
        area = digits(3)
        values = {
            "email": f"{word()}.{digits(2)}@{word()}.example.com", "ip": ".".join(str(draw.randint(1, 254)) for _ in range(4)),
            "card": digits(16), "phone": f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}",
            "secret": draw.choice(('token = "{}"', "password={}", "api_key: {}", "secret {}", 'key = "{}"')).format(key(draw.randint(16, 40))),
            "account": draw.choice(("ssn {}-{}-{}", "passport {}{}{}", "account {}{}{}", "tax id {}-{}-{}")).format(digits(3), digits(2), digits(4)),
            "other": draw.choice((digits(4), digits(2), f"{digits(1)},{digits(3)}", f"{digits(1)}.{digits(1)}", f"v{digits(1)}.{digits(2)}", f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{word()}{digits(1)}", digits(8))),
        }
        local = draw.choice((f"({area}) {digits(3)}-{digits(4)}", f"{area}-{digits(3)}-{digits(4)}", f"({area}) {digits(7)}"))
        number = draw.choice((digits(3), f"{digits(3)}-{digits(3)}", f"{digits(4)}-{digits(4)}", f"({digits(1)})", f"({digits(4)})", f"({digits(3)})"))
        for tag, value in [*values.items(), ("phone", local), ("other", number)]:
            end = draw.choice(("", "", ".", ",", "!!", "%%%"))
            middle = [(w, tag if CANDIDATE.match(w) else "other") for w in (value + end).split()]
            before, after = ([(word(), "other") for _ in range(draw.randint(0, 2))] for _ in range(2))
            out.append(before + middle + after)
    return out


def tagged_value(text: str, kind: str, start: int, stop: int) -> Span | None:
    """The value itself within tagged words, or none if they can't hold one of its kind."""
    if kind in ("secret", "account"):
        found = max(VALUE.finditer(text, start, stop), key=lambda m: len(m[0]), default=None)
        return (kind, *(found.span() if found else (start, stop)))
    found = {"phone": LOCAL_PHONE, "email": MAILBOX, "card": CARD}.get(kind, ADDRESS).search(text, start, stop)
    digits = "".join(filter(str.isdigit, found[0])) if found else ""
    right = {"phone": len(digits) in LOCAL_DIGITS, "card": 12 <= len(digits) <= 19 and luhn(digits), "email": True}
    return (kind, *found.span()) if found and right.get(kind, False) else None


def shape_spans(texts: list[str], tagger: ShapeTagger) -> list[list[Span]]:
    """Spans of each text that the tagger finds, trimmed to the value itself."""
    windows, places = [], []
    for row, text in enumerate(texts):
        tokens: list[tuple[int, int]] = []
        for m in CANDIDATE.finditer(text):
            head = text[max(tokens[-1][1] if tokens else 0, m.start() - 40) : m.start()]
            near = [(m.start() - len(head) + w.start(), m.start() - len(head) + w.end()) for w in TOKEN.finditer(head)]
            if tokens and (len(near) > BEFORE or m.start() - tokens[-1][1] > 40):
                windows.append([text[a:b] for a, b in tokens])
                places.append((row, tokens))
                tokens = []
            tokens = tokens + near[-BEFORE:] + [m.span()]
        if tokens:
            windows.append([text[a:b] for a, b in tokens])
            places.append((row, tokens))
    out: list[list[Span]] = [[] for _ in texts]
    for (row, tokens), tags in zip(places, tagger.decode(windows) if windows else [], strict=True):
        joined: list[Span] = []
        for (start, stop), tag in zip(tokens, tags, strict=True):
            # Numbers can be written in several words.
            if tag in ("phone", "card") and joined and joined[-1][0] == tag and joined[-1][2] == start - 1:
                start = joined.pop()[1]
            if tag != "other":
                joined.append((tag, start, stop))
        out[row] += filter(None, (tagged_value(texts[row], *span) for span in joined))
    return out


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


FOUND_SCHEMA = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()), ("spans", pa.string())])


def find_private(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """One row per document: ``doc_id``, counts by kind, ``spans`` (``kind:start:end`` in
    code points, by kind and start) and ``base_sha256``, the digest of the pattern spans.

    What the patterns find always stays. Where none matched, the tagger adds keys, account
    numbers, phone numbers without a country code, mailboxes without a full domain and card
    numbers with other marks; IPv4 addresses are left to the pattern. A null or empty text has
    no spans. Rows are independent, so repeated ones get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts, rows = [t or "" for t in part["text"].to_pylist()], []
                for doc_id, text, added in zip(part["doc_id"].to_pylist(), texts, shape_spans(texts, shared.value), strict=True):
                    fixed = fixed_spans(text)
                    new = [s for s in added if all(s[2] <= a or b <= s[1] for _, a, b in fixed)]
                    counts = {f"n_{k}": sum(s[0] == k for s in fixed + new) for k in KINDS}
                    digest = hashlib.sha256(join_spans(fixed).encode()).hexdigest()
                    rows.append({"doc_id": doc_id, **counts, "base_sha256": digest, "spans": join_spans(fixed + new)})
                yield pa.RecordBatch.from_pylist(rows, FOUND_SCHEMA)

    plain = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return plain.mapInArrow(run, from_arrow_schema(FOUND_SCHEMA))
