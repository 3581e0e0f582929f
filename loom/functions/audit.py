"""Fields of Linux audit lines: blank-separated ``name=value`` tokens.

Example line::

    type=USER_LOGIN msg=audit(1772410330.383:12485): pid=57954 uid=0 ... acct="root"
    exe="/usr/sbin/sshd" hostname=? addr=198.51.100.71 terminal=sshd res=failed'
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three case-sensitive substrings that mark a failed login line.
FAILED_LOGIN_NEEDLES = ("USER_LOGIN", "failed", "acct")



def decode_utf8(value: Column) -> Column:
    """Decode a binary payload as UTF-8 text."""
    return value.cast("string")


def contains_all(line: Column, needles=FAILED_LOGIN_NEEDLES) -> Column:
    """True when ``line`` contains every needle, case-sensitively, anywhere."""
    cond = F.lit(True)
    for needle in needles:
        cond = cond & line.contains(needle)
    return cond


def is_failed_login(line: Column) -> Column:
    """A failed-login line contains USER_LOGIN, failed and acct anywhere, exact case.

    The tests are plain substring tests, so a successful login of an account named
    ``failed_sync`` counts and ``res=FAILED`` alone does not.
    """
    return contains_all(line, FAILED_LOGIN_NEEDLES)


def first_token_containing(line: Column, needle: str) -> Column:
    """The first token (split at single whitespace or '+' characters) that contains
    ``needle``; null if none.

    That token is the one around the first occurrence of ``needle``, so it is found in
    linear time: a byte search for the needle, then the separator-free stretch before
    it (read backwards) and after it."""
    at = F.locate(needle, line)
    before = line.substr(F.lit(1), at - 1)
    head = F.reverse(F.regexp_extract(F.reverse(before), r"^[^\s+]*", 0))
    tail = F.regexp_extract(line.substr(at, F.lit(1 << 30)), r"^[^\s+]*", 0)
    return F.when(at > 0, F.concat(head, tail))


def is_successful_login(line: Column) -> Column:
    """A successful-login line contains USER_LOGIN, res=success and acct, exact case."""
    return contains_all(line, ("USER_LOGIN", "res=success", "acct"))


def first_token_account(line: Column, name: str = "acct") -> Column:
    """Account named in a line by the first-token rule.

    Split the line at single whitespace or '+' characters, take the first token that
    contains ``name`` anywhere, remove '=' characters at its end, split it at '=' and
    return the second piece exactly (quotes kept, hex not decoded); null if there is no
    second piece. ``acct=a=b`` gives ``a``, ``acct==x`` the empty string, ``acct=`` and a
    bare ``acct`` null, and an earlier ``a0="/usr/sbin/acct"`` wins.
    """
    trimmed = F.regexp_replace(first_token_containing(line, name), r"=+\z", "")
    return F.get(F.split(trimmed, "=", -1), 1)


def audit_stamp(line: Column) -> Column:
    """``<seconds>.<millis>:<serial>`` of the first ``msg=audit(...):`` stamp, or ''."""
    return F.regexp_extract(line, r"msg=audit\(([0-9]+\.[0-9]{3}:[0-9]+)\):", 1)


def stamp_instant(seconds: Column, millis: Column) -> Column:
    """The instant ``seconds + millis / 1000`` since the epoch."""
    return F.timestamp_micros(seconds.try_cast("bigint") * 1_000_000 + millis.try_cast("bigint") * 1_000)


def audit_time(line: Column) -> Column:
    """Instant of the first ``msg=audit(<seconds>.<millis>:`` stamp, null if none.

    One regex pass finds the stamp; the pieces are cut from that short match."""
    found = F.regexp_extract(line, r"msg=audit\(([0-9]+\.[0-9]{3}):", 1)
    seconds = F.substring_index(found, ".", 1)
    millis = F.substring_index(found, ".", -1)
    return F.when(found != "", stamp_instant(seconds, millis))


def token_value(line: Column, name: str) -> Column:
    """Value of the first space-separated token starting with ``name=``; null if none.

    Found with a byte search for the token start (at the start of the line or after a
    space), not a regex pass over the whole line."""
    prefix = f"{name}="
    after_space = F.locate(" " + prefix, line)
    start = F.when(line.startswith(prefix), F.lit(1 + len(prefix))).when(
        after_space > 0, after_space + 1 + len(prefix)
    )
    return F.substring_index(line.substr(start, F.lit(1 << 30)), " ", 1)


def field_value(line: Column, name: str, decode_hex: bool = False) -> Column:
    """The field ``name`` of a line, normalized by :func:`clean_field`.

    As an empty value is null there, a missing token may be empty here. So one pattern that
    starts with plain text finds the token, several times faster than cutting the line."""
    return clean_field(F.regexp_extract(F.concat(F.lit(" "), line), f" {name}=([^ ]*)", 1), decode_hex)


def clean_field(value: Column, decode_hex: bool = False) -> Column:
    """Normalize an audit field value.

    Empty values become null; a trailing single quote (the end of an embedded
    ``msg='...'``) is dropped; a value in double quotes loses them; with ``decode_hex``,
    an unquoted value made only of an even number of characters 0-9A-F is hex-encoded
    text and is decoded as UTF-8. Case is kept.
    """
    # One pass drops both kinds of quotes: the value, itself cut from a long line, is named as
    # seldom as possible, because each mention computes it anew.
    plain = F.regexp_replace(value, r"""^"(.*)"'?\z|'\z""", "$1")
    if decode_hex:
        plain = F.when(value.rlike(r"^(?:[0-9A-F]{2})+'?\z"), F.unhex(plain).cast("string")).otherwise(plain)
    return F.when(value != "", plain)


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
