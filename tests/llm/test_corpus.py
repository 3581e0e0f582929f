"""Corpus operators against plain Python on small texts, odd rows included."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loom.llm import language, leaks, lines, packing, private, quality, shards, similar, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, extra="x"):
    """Documents with a null text, an empty one, repeated rows and columns named like the
    operators' own."""
    rows = [(i, t, extra, 7) for i, t in enumerate([*texts, None, "", " \n\t "])]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, _hashes string, n_words int")


def sentences(seed, n, length=60):
    draw = random.Random(seed)
    return [" ".join(draw.choice(("red", "blue", "sun", "moon", "tree", "river", "stone", "bird", "cloud", "wind")) + str(draw.randint(0, 9)) for _ in range(length)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = sentences(1, 12)
    near = [" ".join([*t.split()[:-1], "changed"]) for t in base[:4]]
    return [*base, *near, "one two three", "ONE two three", "a b c a b c a b c\na b\na b", "## | <b>", base[0], "é " * 70]


def test_quality_counts_match_plain_python(spark, texts):
    docs = table(spark, texts)
    trusted = spark.createDataFrame([(0,), (1,)], "doc_id long")
    for row in quality.rate_documents(docs, trusted).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        wanted = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(full) - len(set(full)), len(inside)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == wanted
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    assert quality.rate_documents(docs.limit(0), trusted).count() == 0


def test_quality_can_be_filtered_on_long_texts(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i % 9000}" for i in range(20_000)))], "doc_id long, text string")
    assert quality.rate_documents(docs, docs.select("doc_id")).filter("kept or base_failed").count() == 1


def test_few_trusted_documents_keep_good_text_of_every_language(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).filter("lang is not null")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    trusted = quality.trusted_ids(labels, 60)
    good = labels.filter("quality = 1").join(trusted, "doc_id", "left_anti").select("doc_id")
    rated = quality.rate_documents(docs, trusted).filter("not base_failed").join(good, "doc_id", "left_semi")
    shares = {r.lang: r.share for r in rated.groupBy("lang").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert len(shares) == 4 and min(shares.values()) >= 0.9


def test_pattern_spans_match_plain_patterns():
    draw = random.Random(4)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(draw.choice(("1", "255", "256", ".", ".", "@", "ab", "-", " ", "+", "é")) for _ in range(draw.randint(1, 15)))
        wanted = [("email", *m.span()) for m in email.finditer(text)]
        wanted += [("ip", *m.span()) for m in address.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in private.fixed_spans(text) if s[0] in ("email", "ip")] == wanted


def test_tagger_finds_keys_that_no_pattern_has(spark):
    tagger = private.ShapeTagger(private.labelled_sentences())
    held = private.labelled_sentences(99)
    found = tagger.decode([[w for w, _ in s] for s in held])
    right = [tag == got for s, tags in zip(held, found) for (_, tag), got in zip(s, tags)]
    assert sum(right) / len(right) > 0.97
    key = "0f3c" * 8  # made up for the test
    docs = table(spark, [f'token = "{key}" and 4111 1111 1111 1111', "in 2024 we had 1,000 birds"])
    rows = private.find_private(docs, tagger).collect()
    assert {r.spans for r in rows if r.doc_id == 0} == {"card:47:66,secret:9:41"}
    assert {r.spans for r in rows if r.doc_id != 0} == {""}
    assert {r.base_sha256 for r in rows if r.doc_id == 0} == {hashlib.sha256(b"card:47:66").hexdigest()}


def test_tagger_reports_whole_numbers_without_country_code():
    tagger = private.ShapeTagger(private.labelled_sentences())
    # The number is made up for the test.
    for text in ("call (212) 555-0100 now", "(212) 555-0100"):
        at = text.index("(")
        assert private.shape_spans([text], tagger) == [[("phone", at, at + 14)]]


def test_very_long_words_take_linear_time():
    tagger = private.ShapeTagger(private.labelled_sentences())
    start = time.perf_counter()
    for text in ("a" * 1_000_000, "漢" * 1_000_000, "a" * 1_000_000 + "@", "9" * 1_000_000):
        private.fixed_spans(text)
        private.shape_spans([text], tagger)
    assert time.perf_counter() - start < 10


def test_toxicity_reads_disguised_words(spark):
    # Insults and labels are made up for the test.
    draw = random.Random(2)
    rows = [(i, f"{t} {'idiot moron'.split()[i % 4 // 2] if i % 2 else ''}", i % 2) for i, t in enumerate(sentences(draw.random(), 200, 12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs)
    assert min(map(model.score, ("you idiot", "you 1d10t", "an i d i o t here", "idiooooot", "m0r0n!!", "idiiot", "morron", "red1 id iot.", "i d ! o t", f"i{'d' * 41}iot"))) > 0.5
    assert max(map(model.score, ("red1 sun2", "", None, "4 2 1 7"))) < 0.5
    assert toxicity.score_toxicity(table(spark, ["idiot"]), model).filter("score between 0 and 1").count() == 5


def test_similar_groups_match_brute_force(spark, texts):
    def shingles(text):
        words = [w.lower() for w in WORD.findall(text or "")]
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    docs = table(spark, texts)
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    rows = similar.group_similar(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert len(rows) == docs.count()
    assert similar.drop_similar(docs).count() == len(set(group.values()))
    assert similar.group_similar(docs.limit(0)).count() == 0


def test_bucket_links_match_pairwise_comparison():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 60, 100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[draw.random(100) > 0.12], draw.integers(0, 1 << 60, 4, dtype=np.uint64)])) for _ in range(40)]
    group = list(range(40))
    for _ in sets:
        for a, b in itertools.combinations(range(40), 2):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                group[a] = group[b] = min(group[a], group[b])
    assert sorted(similar.links(list(range(40)), sets)) == [(i, g) for i, g in enumerate(group) if i != g]


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).filter("text is not null and lang is not null")
    model = language.train(docs.filter("doc_id % 4 > 0"))
    held = docs.filter("doc_id % 4 = 0")
    right = language.identify(held, model).join(held, "doc_id").filter("lang = lang_pred").count()
    assert right > 0.95 * held.count()
    assert model.predict([None, "", "12 :-)"]) == [("und", 0.0, True)] * 3
    code = language.codewords(30)
    assert min((a != b).sum() for a, b in itertools.combinations(code, 2)) >= 5


def test_packed_ids_are_those_of_the_tokenizer(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, [*texts, "It's 3.5% <|endoftext|> _x_ ΑΣ. ÉCOLE, don't!!"])
    plain = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, size=50).collect()
    for doc in docs.collect():
        ids = b"".join(bytes(r.ids) for r in sorted({r.piece: r for r in rows if r.doc_id == doc.doc_id}.values(), key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(doc.text or "", add_special_tokens=False).ids, 1]
    for _, part in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for row in part:
            assert row.offset == at
            at += row.length
        assert at <= 50


def test_words_are_encoded_as_in_their_text():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, known = tokenizers.Tokenizer.from_file(path), packing.WordIds(path)
    # Made up: letters that change when composed or lower-cased, beside marks and white space.
    rng, signs = random.Random(1), "aAbHe\u0301\u0331\u0130\ufb2a\u0958 .,!('s$%1 \n\x85\u65e5"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(5000)]
    ids, bounds = known.encode(pa.array(texts))
    for text, start, stop in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[start:stop].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_shards_fit_their_limit(spark, texts):
    docs = table(spark, texts * 5)
    rows = shards.assign_shards(docs, 2000).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    held = Counter()
    for row in rows:
        held[row.shard] += row.n_bytes
    assert all(held[r.shard] == r.shard_bytes <= 2000 for r in rows)
    assert not any(a != b and b.startswith(a) for a, b in itertools.permutations(held, 2))


def test_leaks_are_found_inside_long_documents(spark, texts):
    items = spark.createDataFrame([(1, " ".join(texts[5].split()[10:40])), (2, "never seen words in any of the texts here"), (3, None), (4, "one two three")], "item_id long, text string")
    docs = table(spark, [*texts, " ".join(sentences(8, 50)) + " " + texts[5].upper()])
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()}
    assert found == {(5, 1), (len(texts), 1), (12 + 4, 4), (12 + 5, 4)}
    assert leaks.drop_leaks(docs, items).count() == docs.count() - 4


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_match_brute_force(spark, edits):
    draw, seen = random.Random(edits), []
    for line in sentences(5, 15, 8) * 3:
        chars = list(line)
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(chars))
            chars[at : at + draw.randint(0, 1)] = draw.choice(("", "x", "y"))
        seen.append("".join(chars))

    docs = spark.createDataFrame([(i, f"{a}\nshort\n{b}") for i, (a, b) in enumerate(zip(seen[::2], seen[1::2]))] + [(99, None)], "doc_id long, text string")
    order = [x for pair in zip(seen[::2], seen[1::2]) for x in pair]
    kept = [all(distance(a, b) > edits for b in order[:i]) for i, a in enumerate(order)]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, edits, 20).collect()}
    assert got.pop(99) is None
    for i in got:
        a, b = order[2 * i : 2 * i + 2]
        assert got[i] == "\n".join([a] * kept[2 * i] + ["short"] + [b] * kept[2 * i + 1])


def test_long_lines_are_compared_by_equal_stretches(spark):
    draw, rows = random.Random(8), []
    for _ in range(300):
        a = "".join(draw.choice("abé") for _ in range(draw.randint(8, 40)))
        chars = list(a)
        for _ in range(draw.randint(0, 6)):
            at = draw.randrange(len(chars))
            chars[at : at + draw.randint(0, 1)] = draw.choice(("", "a", "b"))
        rows.append((a, "".join(chars), draw.randint(1, 5)))
    pairs = spark.createDataFrame(rows, "a string, b string, edits int").filter("abs(length(a) - length(b)) <= edits")
    got = pairs.select("*", lines.within_edits(F.col("a"), F.col("b"), F.length("a"), F.length("b"), F.col("edits")).alias("near")).collect()
    assert len({r.near for r in got}) == 2
    assert all(r.near == (distance(r.a, r.b) <= r.edits) for r in got)


def test_longer_lines_may_differ_by_more_edits(spark):
    draw, order = random.Random(6), []
    for size in (36, 41, 79, 81, 118, 121, 158, 161, 250, 322, 645):
        line = "".join(draw.choice("abcdefgh ") for _ in range(size))
        for n in (0, 1, 2, 3, 4, 5, 6, 7) * 3:
            chars = list(line)
            for _ in range(n):
                at = draw.randrange(len(chars))
                chars[at : at + draw.randint(0, 1)] = draw.choice(("", "x", "y"))
            order.append("".join(chars).strip())

    def allowed(a, b):
        size = min(len(a), len(b))
        return size // 40 if size < 160 else 4 + (size >= 320) + (size >= 640)

    kept = [not any(abs(len(a) - len(b)) < 8 and distance(a, b) <= allowed(a, b) for b in order[:i]) for i, a in enumerate(order)]
    got = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(order)), "doc_id long, text string")).collect()
    assert [r.n_dropped_lines == 0 for r in sorted(got)] == kept


def test_short_lines_are_cut_when_they_repeat_in_a_passage(spark):
    rows = [
        (1, "All rights reserved.\n\nfirst"),
        (2, "second\n\nAll rights reserved."),
        (3, "All rights reserved!\nfirst"),
        (4, "new\nAll rights reserved.\n\nfirst\nfirst\nold\nfirst"),
    ]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "second\n", 3: rows[2][1], 4: "new\n\nold\nfirst"}


def test_ordinary_short_lines_of_code_stay(spark):
    # Small code files made up for the test.
    codes = [f"def {name}(x):\n    if x:\n        return {name}_value(x)\n    }}\n---\nYes." for name in ("alpha", "second", "another")]
    docs = spark.createDataFrame(list(enumerate(codes)), "doc_id long, text string")
    assert [r.text for r in lines.drop_repeated_lines(docs).orderBy("doc_id").collect()] == codes


def test_lines_with_many_copies_are_indexed_once(spark, monkeypatch):
    indexed, make = [], lines.segment_keys
    monkeypatch.setattr(lines, "MAX_COPIES", 3)
    monkeypatch.setattr(lines, "segment_keys", lambda rows, classes: indexed.append(rows.count()) or make(rows, classes))
    line = "a line of many documents that is long enough to have segments"
    docs = spark.createDataFrame([(None, line), *((i, line) for i in range(9)), (9, f"{line}s")], "doc_id long, text string")
    assert {r.doc_id for r in lines.drop_repeated_lines(docs).collect() if r.text} == {None}
    assert indexed == [2]


def test_letters_and_blanks_of_lines_are_counted(spark):
    rows = ["", " \t", f" {'x' * 19} ", f"\t{'x' * 20}\r", f"{'é' * 10}{' ' * 9}t ", f"{'é' * 10}{' ' * 8}t ", "eel tea Eat cm vim 12"]
    got = spark.createDataFrame([(x,) for x in rows], "line string").select("line", F.array(*lines.letter_counts(F.col("line"))).alias("n"), lines.stands_alone(F.col("line")).alias("alone"))
    for r in got.collect():
        known = [sum(r.line.count(c) for c in letters) for letters in lines.LETTERS]
        assert r.n == [*known, len(r.line) - sum(known)]
        assert r.alone == (len(r.line.strip(lines.SEPARATORS)) >= 20)


def test_repeated_lines_of_odd_tables(spark):
    long = "a line that is long enough to be compared by its segments " * 2000
    rows = [(1, long, "a"), (1, long, "a"), (2, f"{long}x", "b"), (None, "", "c"), (None, None, "d"), (3, "\n \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _cut_id string")
    got = sorted(((r.doc_id, r.text, r._cut_id) for r in lines.drop_repeated_lines(docs).collect()), key=str)
    assert got == sorted([*rows[:2], (2, "", "b"), *rows[3:]], key=str)
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_archives_round_trip_and_salvage(spark, scratch_dir):
    long = "<p>" + "é" * 80
    pages = spark.createDataFrame([(3, "http://a.example/ x", long), (2, None, long), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\n"), (7, "u", "short"), (8, "u", "short")], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch_dir}/w")
    rows = {r.record_id: r for r in warc.read_archives(spark, f"{scratch_dir}/w").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items() if r.record_type == "revisit"} == {"<urn:page:3>": ("revisit", "<urn:page:2>")}
    for page in pages.collect():
        data, row = (page.html or "").encode(), rows[f"<urn:page:{page.page_id}>"]
        assert (row.payload_digest, row.payload_bytes) == (hashlib.sha256(data).hexdigest(), len(data))

    names = [os.path.join(f"{scratch_dir}/w", n) for n in os.listdir(f"{scratch_dir}/w") if n.startswith("part")]
    whole = b"".join(open(n, "rb").read() for n in names)
    good = list(warc.salvage(whole))
    second = good[1]
    # Damage made up for the test: one byte changed in the second record.
    at = second["offset"] + second["length"] - 6
    broken = whole[:at] + b"?" + whole[at + 1 :]
    found = list(warc.salvage(broken))
    assert [r["record_id"] for r in found if "record_id" in r] == [r["record_id"] for i, r in enumerate(good) if i != 1]
    assert [(r["offset"], r["length"]) for r in found if "problem" in r] == [(second["offset"], second["length"])]
    members = [gzip.compress(whole[r["offset"] : r["offset"] + r["length"]]) for r in good]
    members[2] = members[2][:30]
    assert sum("record_id" in r for r in warc.salvage(b"".join(members))) == len(good) - 1


def test_compressed_archives_hold_a_gzip_member_for_each_record(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "<p>é\0\r\n" * 500), (2, "u", None), (3, "u", "<p>é\0\r\n" * 500), (4, None, "short")], "page_id long, url string, html string")
    # A record of over 16 MB has a size that doesn't end with a zero byte.
    pages = pages.union(spark.range(5, 6).selectExpr("id", "'u'", "repeat('long page ', 1800000)")).union(pages.filter("page_id = 4"))
    rows = {}
    for compressed in (False, True):
        warc.write_archives(pages.coalesce(1), f"{scratch_dir}/{compressed}", compressed)
        found = warc.read_archives(spark, f"{scratch_dir}/{compressed}")
        rows[compressed] = sorted(found.select("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", F.sha2("payload", 256), "problem").collect())
    assert rows[True] == rows[False] and len(rows[True]) == 6

    names = [os.path.join(f"{scratch_dir}/True", n) for n in os.listdir(f"{scratch_dir}/True") if n.startswith("part")]
    whole = b"".join(open(n, "rb").read() for n in names)
    assert len(whole) < 100_000
    assert gzip.decompress(whole).count(b"WARC/1.1\r\n") == 6
    second = list(warc.salvage(whole))[1]
    # Damage made up for the test: the second record is cut short.
    broken = whole[: second["offset"] + 30] + whole[second["offset"] + second["length"] :]
    assert sum("record_id" in r for r in warc.salvage(broken)) == 5


def test_gzip_archives_take_time_in_proportion():
    def seconds(n):
        # Random bytes, made up for the test, don't shrink.
        records = (b"WARC/1.1\r\nContent-Length: 2000\r\n\r\n" + random.Random(i).randbytes(2000) + b"\r\n\r\n" for i in range(n))
        data, start = b"".join(map(gzip.compress, records)), time.perf_counter()
        assert sum("record_id" in r for r in warc.salvage(data)) == n
        return time.perf_counter() - start

    assert seconds(20_000) < 5 * seconds(10_000)
