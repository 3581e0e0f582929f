"""Remove lines that other documents, or the same one, have had before.

Lines count as equal up to a few edits, more of them in longer lines. Two such lines share
at least one of a few segments, shifted by no more than the edits allow. So every line is
indexed by its segments and looked up by the substrings that could be another line's; only
lines that meet there are compared, first by how often they use some letters, then with a
banded edit distance.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.llm.text import SEPARATORS, fresh, pinned, spread
from loom.session import work_dir

#: Shorter lines must be equal to count as repeated: an edit makes another word of them.
MIN_NEAR_CHARS = 40
#: Shorter lines, such as a bracket or "Yes.", repeat by chance. They only go along with a longer one.
MIN_ALONE_CHARS = 20
#: Frequent letters of European languages, and groups of rarer ones.
LETTERS = (*"etaoinsrhldu", "cm", "fgwy", "bkpv")
#: From here on, comparing lines by their equal stretches is faster than character by character.
MIN_STRETCH_CHARS = 1000
#: Lines with more copies are few enough to be known to every task.
MAX_COPIES = 1000
#: No string is longer.
MAX_CHARS = (1 << 31) - 1

PLACE = ("doc_id", "text_hash", "line_no")


def edit_classes(max_edits: int | None, min_chars: int | None) -> list[tuple[int, int, int]]:
    """Shortest line, end and number of edits of each class of line lengths, without a gap.

    ``max_edits`` allows the same number everywhere. Without it there is one edit for every
    40 characters up to 160, and one more each time the length doubles from there."""
    if max_edits is None:
        steps = [(40, 1), (80, 2), (120, 3), *((160 << i, 4 + i) for i in range(24))]
        least = max(min_chars or 0, MIN_NEAR_CHARS)
    else:
        least = max(min_chars or MIN_NEAR_CHARS, max_edits + 1)
        steps = [(least << i, max_edits) for i in range(31) if max_edits and least << i <= MAX_CHARS]
    stops = [*(start for start, _ in steps[1:]), MAX_CHARS]
    return [(max(start, least), stop, edits) for (start, edits), stop in zip(steps, stops, strict=bool(steps)) if stop > least]


def segment_keys(lines: DataFrame, classes: list[tuple[int, int, int]]) -> DataFrame:
    """Hashes of the segments of ``line``, a row for each: ``line_hash``, ``key`` and ``allowed``, the number
    of edits, below zero if the segment is shifted and so not the line's own.

    Of k edits between two lines, at most k // 2 lie before some place or at most
    (k - 1) // 2 behind it. An end with at most e edits has e + 1 segments, counted from
    that end. One of them is whole and has exactly as many edits before it as segments,
    so it is shifted by no more than its number. Of the two lines, the one that is longer
    after the first shifting edit looks the other's segments up, so that a shift back
    costs two edits more. Segments have one length in each class; a line a few edits too
    long for a class is in it too, as its partner may be shorter.
    """
    ends = []
    for start, stop, edits in classes:
        width = max(0, (start - edits + 1) // (edits + 1))
        ends += [(start, min(stop + edits, MAX_CHARS), edits, width, 0, edits // 2), (start, min(stop + edits, MAX_CHARS), edits, width, 1, (edits - 1) // 2)]
    # The ends for each range of sizes are constants, and rows instead of nested arrays let Spark compile the rest.
    names = ("start", "edits", "width", "back", "last")
    of_size = F.when(F.lit(False), F.lit(None).cast(f"array<struct<{', '.join(f'{name}: int' for name in names)}>>"))
    for low, high in pairwise(sorted({edge for end in ends for edge in end[:2]})):
        inside = [(start, *rest) for start, stop, *rest in ends if start <= low and high <= stop]
        rows = (", ".join(f"{value} {name}" for name, value in zip(names, end, strict=True)) for end in inside)
        of_size = of_size.when(F.col("size") < high, F.expr(f"array({', '.join(f'struct({row})' for row in rows)})"))
    keys = lines.select("line_hash", "line", "size", spread(of_size).alias("end")).select("line_hash", "line", "size", "end.*")
    number, shift = F.col("number"), F.col("shift")
    keys = keys.select("*", spread(F.sequence(F.lit(0), "last")).alias("number"))
    keys = keys.select("*", spread(F.sequence(-F.greatest(F.lit(0), number - 2), number)).alias("shift"))
    at = number * F.col("width") + shift
    at = F.when(F.col("back") == 1, F.col("size") - at - F.col("width")).otherwise(at)
    value = F.xxhash64("start", "back", "number", F.substring("line", at + 1, F.col("width")))
    return keys.select("line_hash", value.alias("key"), F.when(shift == 0, F.col("edits")).otherwise(-F.col("edits")).alias("allowed"))


def numbered_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line of at least ``min_chars`` characters with its place, and ``nth``, its number
    among the lines that aren't blank. Blank lines are left out: they part paragraphs and hold
    nothing that could repeat."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    filled = F.filter(lines, lambda x: F.ltrim(x["line"], F.lit(SEPARATORS)) != "")
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode_outer(filled).alias("nth", "at"))
    return lines.select("doc_id", "text_hash", "nth", "at.*").withColumn("size", F.length("line")).filter(F.col("size") >= min_chars)


def letter_counts(line: Column) -> list[Column]:
    """How often a line has each group of letters, and all other characters."""
    # One letter stands for its group, so that the line is gone through by letter only once.
    coded = F.translate(line, "".join(LETTERS), "".join(letters[0] * len(letters) for letters in LETTERS))
    counts = [F.length(coded) - F.length(F.replace(coded, F.lit(letters[0]), F.lit(""))) for letters in LETTERS]
    return [*counts, F.length(coded) - sum(counts)]


def stands_alone(line: Column) -> Column:
    """Whether a line has ``MIN_ALONE_CHARS`` characters without the blanks around it."""
    blanks = F.lit(SEPARATORS)
    return F.ltrim(F.substring(F.ltrim(line, blanks), MIN_ALONE_CHARS, MAX_CHARS), blanks) != ""


def within_edits(a: Column, b: Column, size_a: Column, size_b: Column, edits: Column) -> Column:
    """Whether two long strings of known sizes are at most ``edits`` apart, found by how far each number of
    edits gets on each diagonal, the difference of the places in ``b`` and ``a``. Equal
    stretches are measured in steps of powers of two, so the work hardly grows with length."""
    steps = F.array(*(F.lit(1 << i) for i in range(30, -1, -1)))

    def slid(at: Column, diagonal: Column) -> Column:
        def step(at: Column, width: Column) -> Column:
            inside = (width <= size_a - at) & (width <= size_b - at - diagonal)
            equal = F.substring(a, at + 1, width) == F.substring(b, at + diagonal + 1, width)
            return F.when(inside & equal, at + width).otherwise(at)

        return F.aggregate(steps, at, step)

    def reaches_end(reached: Column) -> Column:
        return F.coalesce(F.get(reached, size_b - size_a + edits) >= size_a, F.lit(False))

    def one_more(reached: Column, _: Column) -> Column:
        def next_reach(at: Column, i: Column) -> Column:
            start = F.greatest(at + 1, F.get(reached, i - 1), F.get(reached, i + 1) + 1)
            inside = F.least(start, size_a, size_b - (i - edits))
            return F.when(start.isNotNull(), slid(inside, i - edits))

        return F.when(reaches_end(reached), reached).otherwise(F.transform(reached, next_reach))

    first = F.transform(F.sequence(-edits, edits), lambda diagonal: F.when(diagonal == 0, slid(F.lit(0), F.lit(0))))
    return F.aggregate(F.sequence(F.lit(1), edits), first, one_more, reaches_end)


def in_passages(hits: DataFrame) -> DataFrame:
    """Repeated lines without the short ones that have no longer one in their passage, a run
    of repeated lines with nothing but blank lines between."""
    document = Window.partitionBy("doc_id", "text_hash")
    passage = F.col("nth") - F.row_number().over(document.orderBy("nth"))
    whole = Window.partitionBy("doc_id", "text_hash", "passage")
    return hits.withColumn("passage", passage).withColumn("anchored", F.max("alone").over(whole)).filter("anchored")


def repeated_lines(docs: DataFrame, max_edits: int | None = None, min_chars: int | None = None) -> DataFrame:
    """Places of the lines that are like a line at an earlier place, in order of ``doc_id``
    and line: ``doc_id``, ``text_hash``, ``line_no``.

    Lines are alike if they are equal or within the edits that ``edit_classes`` allows for
    the shorter one. Lines under ``min_chars`` characters are left alone; without it, equal
    lines of every length count, and edits from ``MIN_NEAR_CHARS`` characters on. Lines under
    ``MIN_ALONE_CHARS`` count only in a passage with a longer repeated line.

    Equal lines are grouped by hash with one small row for each task. For the others,
    only segments that different lines share go on, and only their lines are compared; a
    line needs one earlier match, so no pairs are written.
    """
    spark = docs.sparkSession
    base = work_dir(spark, "lines")
    lines = numbered_lines(docs, min_chars or 1).withColumn("line_hash", F.xxhash64("line"))
    lines.select(F.struct(*PLACE).alias("place"), "line_hash", "nth", stands_alone(F.col("line")).alias("alone")).write.parquet(f"{base}/places")
    places = spark.read.parquet(f"{base}/places")
    first = places.groupBy("line_hash").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    first.write.parquet(f"{base}/first")
    first = spark.read.parquet(f"{base}/first")

    classes = edit_classes(max_edits, min_chars)
    long = lines.filter(F.col("size") >= (classes[0][0] if classes else MAX_CHARS))
    # Of a line with very many copies, only the first is looked at, so that they don't meet in one task.
    common = first.filter(F.col("n") > MAX_COPIES).select("line_hash", "first")
    once = long.join(F.broadcast(common), "line_hash", "left").filter(F.col("first").isNull() | (F.struct(*PLACE) == F.col("first")))
    same = Window.partitionBy("key")
    keys = segment_keys(once, classes).select("*", *(f("line_hash").over(same).alias(name) for f, name in ((F.min, "a"), (F.max, "b"))), F.max("allowed").over(same).alias("own"))
    keys = keys.filter("a != b and own > 0").select("line_hash", "key", F.abs("allowed").alias("edits"))
    keys.distinct().write.parquet(f"{base}/met")
    met = spark.read.parquet(f"{base}/met")
    met_lines = met.select("line_hash").distinct().join(first, "line_hash").select("line_hash", F.col("first.*"), "first")
    texts = long.drop("line_hash").join(met_lines, [long[c].eqNullSafe(met_lines[c]) for c in PLACE]).select("line_hash", "line", "size", "first")
    counts = [f"letters_{i}" for i in range(len(LETTERS) + 1)]
    letters = (n.alias(c) for n, c in zip(letter_counts(F.col("line")), counts, strict=True))
    texts.dropDuplicates(["line_hash"]).select("*", *letters).write.parquet(f"{base}/texts")

    # Lines that share several segments are compared at the smallest one only. An edit changes
    # two letter counts at most.
    texts = spark.read.parquet(f"{base}/texts")
    shared = met.groupBy("line_hash", "edits").agg(F.collect_set("key").alias("keys"))
    looked = shared.join(texts, "line_hash").select("*", spread("keys").alias("key"))
    # Both sides have the same columns, so that their rows are dealt once.
    changes = " + ".join(f"abs(a.{c} - b.{c})" for c in counts)
    met = F.expr("a.key = b.key and a.edits = b.edits and a.line_hash != b.line_hash")
    close = F.expr(f"abs(a.size - b.size) <= a.edits and {changes} <= 2 * a.edits and b.first < a.first and array_min(array_intersect(a.keys, b.keys)) = a.key")
    equal = F.when(F.col("a.size") < MIN_STRETCH_CHARS, F.expr("levenshtein(a.line, b.line, a.edits) >= 0"))
    equal = equal.otherwise(within_edits(*map(F.col, ("a.line", "b.line", "a.size", "b.size", "a.edits"))))
    near = looked.alias("a").join(looked.alias("b"), met & close & equal, "left_semi").select("line_hash").distinct().withColumn("near", F.lit(True))
    marked = first.join(near, "line_hash", "left").filter("n > 1 or near")
    hits = places.join(marked, "line_hash").filter(F.col("near") | (F.col("place") != F.col("first")))
    return in_passages(hits.select("place.*", "nth", "alone").distinct()).select(*PLACE)


def drop_repeated_lines(docs: DataFrame, max_edits: int | None = None, min_chars: int | None = None) -> DataFrame:
    """``docs`` with every repeated line cut out of ``text``, and ``n_dropped_lines``.

    The first of several like lines stays, in order of ``doc_id`` (null first) and line.
    A line goes if any earlier line is like it, cut or not; blank lines stay, and so do short
    ones that repeat by themselves, not in a passage (see ``repeated_lines``). Rows with equal id and text
    count as one document and stay alike. Null and empty texts stay as they are; a text
    of which all lines go becomes empty. ``max_edits`` and
    ``min_chars`` are as in ``repeated_lines``. An empty table gives an empty result.
    """
    text_hash, lines, gone, bounds, cut_id, cut_hash = fresh(docs, "text_hash", "_lines", "_gone", "_bounds", "_cut_id", "_cut_hash")
    count = "n_dropped_lines"
    cut = repeated_lines(docs, max_edits, min_chars).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list("line_no")).alias(gone))
    cut = cut.select(F.col("doc_id").alias(cut_id), F.col("text_hash").alias(cut_hash), gone)
    df = docs.withColumn(text_hash, F.xxhash64("text"))
    df = df.join(cut, df["doc_id"].eqNullSafe(cut[cut_id]) & (df[text_hash] == cut[cut_hash]), "left")
    df = pinned(df, lines, F.when(F.col(gone).isNotNull(), F.split("text", "\n")))
    df = pinned(df, bounds, F.when(F.col(gone).isNotNull(), F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))))

    def between(at: Column, i: Column) -> Column:
        """The lines from one cut to the next, so that the work is linear."""
        stop = F.coalesce(F.get(bounds, i + 1), at + 1)
        return F.slice(F.col(lines), at + 2, stop - at - 1)

    rest = F.array_join(F.flatten(F.transform(bounds, between)), "\n")
    names = [c for c in docs.columns if c != count]
    out = df.select(*(F.when(F.col(gone).isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else F.col(c) for c in names),
                    F.greatest(F.size(gone), F.lit(0)).alias(count))
    return out
