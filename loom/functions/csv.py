"""Delimited-text fields as Column expressions.

A comma splits fields only outside double quotes; inside a quoted field a quote is
written twice. Equivalently, a comma is a separator when an even number of quotes
precedes it, and a line with an odd number of quotes has a quote left open.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: runs of characters other than comma and quote, or quoted chunks. Every
# match starts at a separator (a comma is put in front of the line), so no match is
# empty. Possessive quantifiers keep the regex engine linear on long fields.
_FIELD_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+")*+)'


def quote_count(line: Column) -> Column:
    """Number of double-quote characters in a line."""
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def has_open_quote(line: Column) -> Column:
    """True when a quote is left open (an odd number of quotes)."""
    return (quote_count(line) % 2) == 1


def field_count(line: Column) -> Column:
    """Number of fields of a line whose quotes are closed: one more than the commas left
    after removing every quoted chunk (quotes pair up left to right, as in
    :func:`split_fields`) and all other text. Cheaper than splitting when only the count
    is needed."""
    return (F.length(F.regexp_replace(line, r'(?:[^",]++|"[^"]*+")++', "")) + 1).cast("int")


def split_fields(line: Column) -> Column:
    """Raw fields of a line, quotes still in place (meaningful for closed quotes only)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)


def unquote(field: Column) -> Column:
    """A field wholly in double quotes loses them and its doubled inner quotes are
    undoubled; any other field is returned as it is (nothing is trimmed)."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def to_bigint(text: Column) -> Column:
    """Optional minus and decimal digits within bigint range, else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def to_int(text: Column) -> Column:
    """Decimal digits only (leading zeros allowed) within int range, else null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def to_flag(text: Column) -> Column:
    """'True' is true, 'False' is false, anything else null."""
    return F.when(text == "True", F.lit(True)).when(text == "False", F.lit(False))


def yy_dd_mm_date(text: Column) -> Column:
    """A ``yy.dd.mm`` trending date as the date 20yy-mm-dd; null if invalid."""
    ok = text.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z")
    iso = F.concat(
        F.lit("20"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 7, 2), F.lit("-"), F.substring(text, 4, 2)
    )
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant such as 2026-02-25T03:39:01.542Z; null if invalid or without a
    zone, which would leave its meaning to the session."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T.*(Z|[+-][0-9]{2}:?[0-9]{2})\z"), text.try_cast("timestamp"))
