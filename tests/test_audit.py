"""Failed-login parsing, windows and alerts on small rows built here (the audit lines
below are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loom.functions.audit import clean_field, field_value, first_token_account, is_failed_login, token_value
from loom.operators import audit as ops
from loom.operators.audit import parse_audit_records

T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)

ACCOUNT_CASES = [
    ('acct="root" res=failed', '"root"'),
    ("acct=root res=failed", "root"),
    ('acct="failed_user" res=success', '"failed_user"'),
    ('subacct=x acct="bob" res=failed', "x"),
    ('exe=/bin/acct acct="bob" res=failed', "/bin/acct"),
    ('acct="a+b" res=failed', '"a'),
    ("acct=a=b res=failed", "a"),
    ('acct="" res=failed', '""'),
    ("acct==x res=failed", ""),
    ("acct= res=failed", None),
    ("acct res=failed", None),
]


def test_account_by_first_token_rule(spark):
    rows = [("type=USER_LOGIN " + rest,) for rest, _ in ACCOUNT_CASES]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(first_token_account(F.col("line"))).collect()]
    assert got == [want for _, want in ACCOUNT_CASES]


def test_failed_login_needles_are_case_sensitive_substrings(spark):
    lines = [
        'type=USER_LOGIN acct="root" res=failed',
        'type=USER_LOGIN acct="root" res=FAILED',
        "type=USER_LOGIN acct=failed_sync res=success",
        "type=USER_LOGIN id=1000 res=failed",
        'type=USER_AUTH acct="root" res=failed',
        None,
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(is_failed_login(F.col("line"))).collect()]
    assert got == [True, False, True, False, False, None]


def records(spark, rows):
    """Topic records from (seconds after T0, line, offset)."""
    data = [
        (None, line.encode() if line is not None else None, "audit", 0, off, T0 + dt.timedelta(seconds=s), 0)
        for s, line, off in rows
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"
    return spark.createDataFrame(data, schema)


def failures(seconds, account='"alice"', first_offset=0):
    return [
        (s, f"type=USER_LOGIN msg=audit(1.000:{i}): acct={account} addr=10.0.0.1 res=failed", first_offset + i)
        for i, s in enumerate(seconds)
    ]


def test_five_failures_in_five_seconds_alert_six_windows(spark):
    df = ops.login_anomalies(records(spark, failures([0, 1, 2, 3, 4])), 5, "30 seconds", "5 seconds")
    assert df.count() == 6
    assert {r["failures"] for r in df.collect()} == {5}


def test_four_failures_do_not_alert(spark):
    assert ops.login_anomalies(records(spark, failures([0, 1, 2, 3])), 5).count() == 0


def test_window_end_is_exclusive(spark):
    assert ops.login_anomalies(records(spark, failures([0, 1, 2, 3, 30])), 5).count() == 0


def test_copies_count_once_and_null_payloads_are_skipped(spark):
    rows = failures([0, 1, 2, 3]) + failures([3], first_offset=3) + [(2, None, 99)]
    assert ops.login_anomalies(records(spark, rows), 5).count() == 0
    rows = failures([0, 1, 2, 3, 4]) + failures([4], first_offset=4)
    assert {r["failures"] for r in ops.login_anomalies(records(spark, rows), 5).collect()} == {5}


def test_window_counts_sum_to_six_per_row(spark):
    rows = failures([0, 7, 13, 29, 31, 64], account="a") + failures([3, 4], account="b", first_offset=100)
    counts = ops.sliding_counts(ops.failed_login_accounts(records(spark, rows)))
    assert counts.agg(F.sum("failures")).first()[0] == 6 * len(rows)


def test_alert_sentence_keeps_quotes_and_one_space(spark):
    df = ops.login_anomalies(records(spark, failures([0, 1, 2, 3, 4, 4], account='"root"')), 5)
    messages = {r["message"] for r in df.collect()}
    assert 'user accountname= "root", number of failed login attempts=6' in messages


def test_empty_account_is_counted_then_dropped(spark):
    rows = failures([0, 1, 2, 3, 4], account="=x")
    counts = ops.sliding_counts(ops.failed_login_accounts(records(spark, rows)))
    assert counts.where(F.col("account") == "").count() == 6
    assert ops.login_anomalies(records(spark, rows), 5).count() == 0


def test_bursts_merge_overlapping_windows(spark):
    rows = failures([0, 1, 2, 3, 4]) + failures([200, 201, 202, 203, 204], first_offset=10)
    windows = ops.login_anomalies(records(spark, rows), 5)
    bursts = ops.failure_bursts(windows).collect()
    assert len(bursts) == 2
    assert all(b["windows"] == 6 for b in bursts)


def test_parse_fields(spark):
    line = (
        "node=h1 type=USER_LOGIN msg=audit(1772410330.383:12485): pid=1 uid=0 "
        "msg='op=login acct=726F6F74 exe=\"/usr/sbin/sshd\" hostname=? addr=198.51.100.71 terminal=sshd res=failed'"
    )
    df = spark.createDataFrame([(0, 1, line)], "partition int, offset bigint, line string")
    r = parse_audit_records(df).first()
    assert (r["node"], r["type"], r["serial"], r["account"], r["addr"], r["res"], r["exe"]) == (
        "h1", "USER_LOGIN", 12485, "root", "198.51.100.71", "failed", "/usr/sbin/sshd"
    )
    assert r["audit_time"] == dt.datetime(2026, 3, 2, 0, 12, 10, 383000)


def test_fields_equal_the_cleaned_first_token(spark):
    # Values with stray quotes are made up for the test.
    values = {
        "": None, "'": "", '"': '"', '""': "", '"a"': "a", "\"a\"'": "a", "a'": "a", "a''": "a'", "\"a\"''": "\"a\"'", '"a"b"': 'a"b', '"a': '"a',
        "4142": "AB", "4142'": "AB", '"4142"': "4142", "414": "414", "$1": "$1", '"a\nb"': '"a\nb"',
    }
    lines = [(line, want) for v, want in values.items() for line in (f"acct={v}", f"type=X acct={v} acct=second", f"xacct=no acct={v} res=failed")]
    lines += [("type=X xacct=no", None), ("", None), (None, None)]
    rows = spark.createDataFrame(lines, "line string, want string")
    got = rows.select("line", "want", field_value(F.col("line"), "acct", True).alias("got"), clean_field(token_value(F.col("line"), "acct"), True).alias("cleaned"))
    assert [(r.line, r.got, r.cleaned) for r in got.collect()] == [(line, want, want) for line, want in lines]


def model_bursts(starts, size=30):
    """Sequential merge of sorted window starts into (first start, last end, count)."""
    out = []
    for s in sorted(starts):
        if out and s <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s + size), out[-1][2] + 1)
        else:
            out.append((s, s + size, 1))
    return out


def test_bursts_across_chunks_match_sequential_merge(spark):
    starts = [0, 5, 10, 15, 45, 50, 80, 85, 90, 95, 100, 105, 140, 175, 205, 240, 245]
    rows = [("a", T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 30), 5 + i) for i, s in enumerate(starts)]
    rows.append(("b", T0, T0 + dt.timedelta(seconds=30), 7))
    windows = spark.createDataFrame(rows, "account string, window_start timestamp, window_end timestamp, failures bigint")
    got = sorted(
        (
            int((r["burst_start"] - T0.replace(tzinfo=None)).total_seconds()),
            int((r["burst_end"] - T0.replace(tzinfo=None)).total_seconds()),
            r["windows"],
        )
        for r in ops.failure_bursts(windows, chunk_seconds=20).where(F.col("account") == "a").collect()
    )
    assert got == model_bursts(starts)


def logins(seconds, account='"alice"', first_offset=1000):
    return [
        (s, f"type=USER_LOGIN msg=audit(1.000:{i}): acct={account} addr=10.0.0.9 res=success", first_offset + i)
        for i, s in enumerate(seconds)
    ]


def test_logins_after_failures_match_brute_force_across_chunks(spark):
    # Short chunks and lookback put many logins near a chunk edge; times are made up.
    fail_at = {'"alice"': [5, 14, 15, 18, 19, 21, 58, 59, 60, 61, 62, 119.5, 121], '"bob"': [1, 2, 3, 4, 50, 51]}
    login_at = {'"alice"': [19, 20, 22, 63, 64, 80, 121, 140], '"bob"': [5, 25, 52]}
    rows = []
    for n, account in enumerate(fail_at):
        rows += failures(fail_at[account], account, first_offset=100 * n)
        rows += logins(login_at[account], account, first_offset=1000 + 100 * n)
    recs = records(spark, rows + rows[:3])
    got = ops.logins_after_failures(
        ops.failed_login_accounts(recs), ops.successful_logins(recs), threshold=2, lookback_seconds=20, chunk_seconds=60
    )
    seconds = (F.unix_micros("login_ts") - int(T0.timestamp() * 1_000_000)) / 1_000_000
    got = {(r[0], r[1], r[2]) for r in got.select("account", seconds, "failures_before").collect()}
    want = set()
    for account, times in login_at.items():
        for t in times:
            n = sum(1 for f in fail_at[account] if t - 20 <= f < t)
            if n >= 2:
                want.add((account, float(t), n))
    assert got == want


def test_logins_after_failures_same_for_any_chunk_size(spark):
    # Failure and login times are made up; one-second chunks are far shorter than the lookback.
    fail_at = [0.5, 1, 1, 2.25, 3, 7, 9.999, 10, 10, 11, 30]
    login_at = [1, 3, 10, 10.5, 12, 30, 31, 45]
    recs = records(spark, failures(fail_at) + logins(login_at))
    seconds = (F.unix_micros("login_ts") - int(T0.timestamp() * 1_000_000)) / 1_000_000
    results = []
    for chunk in (1, 7, 3600):
        got = ops.logins_after_failures(
            ops.failed_login_accounts(recs), ops.successful_logins(recs), threshold=1, lookback_seconds=9, chunk_seconds=chunk
        )
        results.append(sorted(tuple(r) for r in got.select(seconds, "failures_before").collect()))
    want = sorted((float(t), n) for t in login_at if (n := sum(1 for f in fail_at if t - 9 <= f < t)) >= 1)
    assert results == [want, want, want]
