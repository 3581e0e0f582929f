"""Text splitting and tokenizing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One separator of the line splitter: a single whitespace character (space, tab,
# newline, vertical tab, form feed, carriage return) or a literal plus sign.
SEPARATOR = r"[\s+]"

# Word, number and punctuation tokens of lower-cased text: a number with inner '.' or
# ',' groups; a run of letters, marks and digits joined by single apostrophes or
# hyphens; any other single non-space character. Alternatives are tried in order.
WORD_TOKEN_PATTERN = (
    r"\p{N}+(?:[.,]\p{N}+)+"
    r"|[\p{L}\p{M}\p{N}]+(?:['-][\p{L}\p{M}\p{N}]+)*"
    r"|[^\s\x0B\p{Z}]"
)


def split_separators(line: Column) -> Column:
    """Split a line at every single whitespace or '+' character, as a line splitter
    that drops trailing empty pieces does.

    Trailing separators are stripped first; a non-empty line with nothing else left has
    no tokens. Every other piece is a word, including the empty pieces in front of a
    leading separator and between two adjacent ones, and the one piece of an empty
    line. A no-break space does not split.
    """
    stripped = F.regexp_replace(line, SEPARATOR + r"+\z", "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when((F.length(line) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR, -1))
    )


def word_tokens(text: Column) -> Column:
    """Lower-case ``text`` and return its word, number and punctuation tokens in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN_PATTERN), 0)


def lines_of(text: Column) -> Column:
    """Cut a text at every newline; a final newline does not start another line and an
    empty text has no lines."""
    body = F.regexp_replace(text, r"\n\z", "")
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
