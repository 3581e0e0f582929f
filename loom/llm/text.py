"""Words and names shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters between words: space and the control characters 9 to 13.
SEPARATORS = " \t\n\x0b\f\r"
SEPARATOR_RUN = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """Words of a text in order; an empty array for a null, empty or blank text."""
    inner = F.trim(text, F.lit(SEPARATORS))
    none = F.array().cast("array<string>")
    return F.when(F.length(inner) > 0, F.split(inner, SEPARATOR_RUN)).otherwise(none)


def word_hashes(text: Column) -> Column:
    """The 64-bit hash of each word; counts and n-grams need no more than these."""
    return F.transform(words(text), lambda x: F.xxhash64(x))


def pinned(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name`` and keep Spark from putting its definition where
    the name is used. A look-up in an array for each element of another one would build
    the array anew every time, as a filter on the result does when it is pushed down."""
    return df.drop(name).select("*", F.explode_outer(F.array(value)).alias(name))


def spread(array: Column | str) -> Column:
    """A row for each element, and one with null for an empty array.

    Plain ``explode`` makes Spark test the array's size before the projection that builds
    it; an array built with look-ups in another one is then built anew for each of them.
    """
    return F.explode_outer(array)


def sampled_ids(df: DataFrame, group: str, limit: int, parts: int = 512) -> DataFrame:
    """``doc_id`` of up to ``limit`` rows of each ``group``, those with the smallest hashes.

    Each group is ranked in ``parts`` first, so that no task sees the whole of a large one.
    """
    order = F.xxhash64("doc_id"), "doc_id"
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    df = df.select("doc_id", F.col(group).alias("_group"), part.alias("_part"))
    for keys in (("_group", "_part"), ("_group",)):
        df = df.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("_place") <= limit)
    return df.select("doc_id")


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names close to ``names`` that ``df`` doesn't have yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out
