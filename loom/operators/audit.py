"""Failed-login detection and audit-line summaries.

The detector's middle part works the same on a table and on a stream:

    records -> record lines -> failed-login lines -> accounts
            -> sliding window counts -> at-least-threshold windows -> alert sentences
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.audit import (
    audit_stamp,
    audit_time,
    decode_utf8,
    epoch_floor,
    field_value,
    first_token_account,
    is_failed_login,
    is_successful_login,
    stamp_instant,
    token_value,
    utc_date,
)
from loom.operators.topics import RECORD_ID
from loom.session import checkpoint_root

ALERT_PREFIX = "user accountname= "
ALERT_MIDDLE = ", number of failed login attempts="


def failed_login_lines(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Failed-login records as ``topic, partition, offset, ts, line``.

    The substring test runs before the de-duplication, so the shuffle that removes
    redelivered copies only carries the few records that pass it.
    """
    kept = record_lines(records).where(is_failed_login(F.col("line")))
    return kept.dropDuplicates(RECORD_ID) if dedup else kept


def failed_login_accounts(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Failed-login records with their account: ``partition, offset, ts, account`` (and
    ``topic``). Records whose account is null are dropped; the empty account stays."""
    kept = record_lines(records).where(is_failed_login(F.col("line"))).select(
        "topic", "partition", "offset", "ts", first_token_account(F.col("line")).alias("account"), "line"
    ).where(F.col("account").isNotNull())
    out = kept.dropDuplicates(RECORD_ID) if dedup else kept
    return out


def seconds(duration: str) -> float:
    """Length of a duration such as ``30 seconds`` or ``1 hour 30 minutes``."""
    return pd.Timedelta(duration).total_seconds()


def sliding_counts(
    rows: DataFrame,
    key: str = "account",
    ts: str = "ts",
    size: str = "30 seconds",
    slide: str = "5 seconds",
    count_col: str = "failures",
) -> DataFrame:
    """Rows per key over epoch-aligned windows ``[start, start + size)`` starting at every
    multiple of ``slide``. Each row lands in size / slide windows; a size that is no
    multiple of the slide is an error."""
    if seconds(size) % seconds(slide):
        raise ValueError(f"window {size!r} is not a multiple of slide {slide!r}")
    return (
        rows.groupBy(F.window(F.col(ts), size, slide).alias("w"), F.col(key))
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col(key),
            F.col(count_col),
        )
    )


def at_least(counts: DataFrame, threshold: int, key: str = "account", count_col: str = "failures") -> DataFrame:
    """Keep non-empty keys whose count is at or above ``threshold`` (inclusive)."""
    return counts.where((F.length(F.col(key)) > 0) & (F.col(count_col) >= threshold))


def alert_tuning(
    accounts: DataFrame,
    lengths: Sequence[int] = (10, 30, 60, 300),
    thresholds: Sequence[int] = (3, 5, 10, 20),
    slide: int = 5,
) -> DataFrame:
    """Alerts, and accounts with alerts, that each window length (in seconds) and threshold
    would raise: ``window_seconds, threshold, alerts, accounts``.

    Windows start at every multiple of ``slide`` seconds. Failures are counted once per
    account and slide; windows of all lengths add up these counts. Pairs that raise no
    alert have zeros. A length that is no multiple of the slide is an error."""
    odd = [length for length in lengths if length <= 0 or length % slide]
    if odd:
        raise ValueError(f"window lengths {odd} are not multiples of slide {slide}")
    slot = F.floor(F.unix_micros("ts") / F.lit(slide * 1_000_000))
    counts = accounts.where(F.length("account") > 0).groupBy("account", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    by_length = counts.withColumn("window_seconds", F.explode(F.array(*[F.lit(length) for length in lengths])))
    earlier = F.explode(F.sequence(F.lit(0), (F.col("window_seconds") / slide).cast("int") - 1))
    windows = (
        by_length.withColumn("earlier", earlier)
        .groupBy("window_seconds", "account", (F.col("slot") - F.col("earlier")).alias("first_slot"))
        .agg(F.sum("n").alias("failures"))
    )
    reached = F.explode(
        F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"at_{t}").alias("alerts")) for t in thresholds])
    )
    found = (
        windows.groupBy("window_seconds", "account")
        .agg(*[F.count_if(F.col("failures") >= t).alias(f"at_{t}") for t in thresholds])
        .select("window_seconds", reached.alias("r"))
        .groupBy("window_seconds", "r.threshold")
        .agg(F.sum("r.alerts").alias("alerts"), F.count_if(F.col("r.alerts") > 0).alias("accounts"))
    )
    pairs = accounts.sparkSession.createDataFrame(
        [(length, t) for length in lengths for t in thresholds], "window_seconds int, threshold int"
    )
    return pairs.join(found, ["window_seconds", "threshold"], "left").na.fill(0, ["alerts", "accounts"])


def alert_message(account, failures):
    """The alert sentence: ``user accountname= <account>, number of failed login attempts=<n>``."""
    return F.concat(F.lit(ALERT_PREFIX), account, F.lit(ALERT_MIDDLE), failures.cast("string"))


def with_alert_messages(windows: DataFrame) -> DataFrame:
    """Add the alert sentence to each anomalous window."""
    return windows.withColumn("message", alert_message(F.col("account"), F.col("failures")))


def login_anomalies(
    records: DataFrame,
    threshold: int = 5,
    size: str = "30 seconds",
    slide: str = "5 seconds",
    time: str = "record",
) -> DataFrame:
    """Accounts with at least ``threshold`` failed logins in a sliding window, as alerts.

    ``time="record"`` windows on the topic record time; ``time="audit"`` on the audit
    stamp written inside the line (records without one are dropped).
    """
    accounts = failed_login_accounts(records)
    if time == "audit":
        accounts = accounts.withColumn("ts", audit_time(F.col("line"))).where(F.col("ts").isNotNull())
    counts = sliding_counts(accounts, size=size, slide=slide)
    return with_alert_messages(at_least(counts, threshold))


def successful_logins(records: DataFrame) -> DataFrame:
    """Distinct successful-login records with their account by the first-token rule:
    ``partition, offset, ts, account, line`` (and ``topic``); empty accounts dropped."""
    kept = record_lines(records).where(is_successful_login(F.col("line"))).select(
        "topic", "partition", "offset", "ts", first_token_account(F.col("line")).alias("account"), "line"
    ).where(F.col("account") != "")
    return kept.dropDuplicates(RECORD_ID)


def logins_after_failures(
    failures: DataFrame, logins: DataFrame, threshold: int = 5, lookback_seconds: int = 300, chunk_seconds: int = 60
) -> DataFrame:
    """Successful logins preceded by at least ``threshold`` failed logins of the same
    account in the ``lookback_seconds`` before them (``[ts - lookback, ts)``): a
    password guessed after a burst of wrong ones.

    The count is a difference of two running counts, failures before ``ts`` minus
    failures before ``ts - lookback``, so each login becomes two probe rows among the
    failures. Running counts are taken inside (account, ``chunk_seconds``) groups and
    shifted by the failures of the account's earlier chunks, summed from a table of one
    row per (account, chunk). Nothing is copied and no failure-login pairs are formed,
    so a hot account's events spread over as many small groups as its time span has
    chunks. The narrow event table is checkpointed, so the two passes over it do not
    read and de-duplicate the records twice."""
    micros = F.unix_micros("ts")
    login = F.struct(
        F.col("ts").alias("login_ts"), "partition", "offset", token_value(F.col("line"), "addr").alias("addr"), "topic"
    )
    probes = logins.select(
        "account",
        login.alias("_login"),
        F.explode(
            F.array(
                F.struct(micros.alias("_t"), F.lit(1).alias("_sign")),
                F.struct((micros - lookback_seconds * 1_000_000).alias("_t"), F.lit(-1).alias("_sign")),
            )
        ).alias("_p"),
    ).select("account", "_p._t", F.lit(0).alias("_fail"), "_login", "_p._sign")
    fail = failures.where(F.col("account") != "").select(
        "account", micros.alias("_t"), F.lit(1).alias("_fail"),
        F.lit(None).cast(probes.schema["_login"].dataType).alias("_login"), F.lit(None).cast("int").alias("_sign"),
    )
    checkpoint_root(failures.sparkSession)
    events = (
        fail.unionByName(probes).withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_seconds * 1_000_000)))
    ).checkpoint()
    # Failures at a probe's own instant sort after it, so they are not counted before it.
    upto = (
        Window.partitionBy("account", "_chunk")
        .orderBy("_t", "_fail")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    probed = events.withColumn("_before", F.sum("_fail").over(upto)).where(F.col("_fail") == 0)
    earlier = Window.partitionBy("account").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = events.groupBy("account", "_chunk").agg(F.sum("_fail").alias("_n")).select(
        "account", "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    found = (
        probed
        .join(offsets, ["account", "_chunk"])
        .groupBy("_login", "account")
        .agg(F.sum(F.col("_sign") * (F.col("_offset") + F.col("_before"))).alias("failures_before"))
        .where(F.col("failures_before") >= threshold)
    )
    return found.select(
        "account", "_login.login_ts", "_login.partition", "_login.offset", "_login.addr",
        F.col("failures_before").cast("bigint"),
    )


def failure_bursts(windows: DataFrame, size_seconds: int = 30, slide_seconds: int = 5, chunk_seconds: int = 86_400):
    """Merge overlapping anomalous windows of an account into bursts.

    Windows of an account in start order join the current burst while their start is at
    or before the largest end seen so far in it. Windows lie on a grid (``size`` long,
    starting every ``slide``), so a window starts a burst exactly when no window of the
    account starts less than ``size`` before it. That test is one aggregation keyed by
    (account, window start) over the windows and the starts they cover, and each
    window's burst is the latest burst start at or before it: a running maximum inside (account, time chunk) groups, carried across
    chunks. No step orders all windows of one account in one task, so a hot account
    costs no more than a chunk of its windows.
    """
    if size_seconds % slide_seconds:
        raise ValueError("the window is not a multiple of the slide")
    steps = size_seconds // slide_seconds
    # Each window emits itself (k = 0) and a marker at each later grid start it covers
    # (k = 1 .. steps); one aggregation per (account, start) then tells real windows
    # from covered starts, reading the windows once.
    marks = windows.select(
        "account", "window_start", "window_end", "failures",
        F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_k"),
    ).select(
        "account",
        (F.col("window_start") + F.make_dt_interval(secs=F.col("_k") * slide_seconds)).alias("window_start"),
        F.when(F.col("_k") == 0, F.col("window_end")).alias("window_end"),
        F.when(F.col("_k") == 0, F.col("failures")).alias("failures"),
        (F.col("_k") == 0).alias("_real"),
        (F.col("_k") > 0).alias("_covered"),
    )
    flagged = (
        marks.groupBy("account", "window_start")
        .agg(
            F.max("window_end").alias("window_end"),
            F.max("failures").alias("failures"),
            F.bool_or("_real").alias("_real"),
            F.bool_or("_covered").alias("_covered"),
        )
        .filter(F.col("_real"))
        .withColumn("_chunk", F.floor(F.unix_seconds("window_start") / chunk_seconds))
        .withColumn("_start_here", F.when(~F.col("_covered"), F.col("window_start")))
    )
    in_chunk = Window.partitionBy("account", "_chunk").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    chunk_last = flagged.groupBy("account", "_chunk").agg(F.max("_start_here").alias("_last"))
    earlier = Window.partitionBy("account").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_last.select("account", "_chunk", F.max("_last").over(earlier).alias("_carry"))
    assigned = flagged.join(carried, ["account", "_chunk"], "left").withColumn(
        "_burst", F.coalesce(F.max("_start_here").over(in_chunk), F.col("_carry"))
    )
    return assigned.groupBy("account", "_burst").agg(
        F.min("window_start").alias("burst_start"),
        F.max("window_end").alias("burst_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("failures").alias("peak_failures"),
    ).drop("_burst")


def record_lines(records: DataFrame) -> DataFrame:
    """Records with a payload as ``topic, partition, offset, ts, line`` (copies kept)."""
    return records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), decode_utf8(F.col("value")).alias("line")
    )


def parse_audit_records(lines: DataFrame) -> DataFrame:
    """Parse audit lines (``partition, offset, line``) into fields.

    node: value of the first token if it starts with ``node=``; type: of the first token
    starting ``type=``; audit_time and serial from the first audit stamp; account,
    addr, res and exe from the first token with that name, cleaned by
    :func:`loom.functions.audit.clean_field` (accounts also hex-decoded). Extra
    columns of ``lines`` (such as ``topic``) are kept.
    """
    line = F.col("line")
    first = F.substring_index(line, " ", 1)
    stamp = audit_stamp(line)
    seconds = F.substring_index(stamp, ".", 1)
    millis = F.substring_index(F.substring_index(stamp, ":", 1), ".", -1)
    serial = F.substring_index(stamp, ":", -1)
    keep = [c for c in lines.columns if c not in ("partition", "offset", "line", "ts")]
    return lines.select(
        *keep,
        "partition",
        "offset",
        F.when(first.startswith("node="), F.substring(first, 6, 1 << 30)).alias("node"),
        token_value(line, "type").alias("type"),
        F.when(stamp != "", stamp_instant(seconds, millis)).alias("audit_time"),
        F.when(stamp != "", serial.try_cast("bigint")).alias("serial"),
        field_value(line, "acct", decode_hex=True).alias("account"),
        field_value(line, "addr").alias("addr"),
        field_value(line, "res").alias("res"),
        field_value(line, "exe").alias("exe"),
    )


def parsed_records(records: DataFrame) -> DataFrame:
    """Every distinct record with a payload, parsed. Parsing runs before the
    de-duplication so that the shuffle carries the parsed fields, not whole lines."""
    parsed = parse_audit_records(record_lines(records))
    return parsed.dropDuplicates(RECORD_ID).drop("topic")


def hourly_type_counts(records: DataFrame) -> DataFrame:
    """Distinct records per UTC hour of record time and audit record type (a null type
    is a group). Hour and type are derived first, so the de-duplication shuffle moves
    ids and two small columns instead of whole lines."""
    narrow = record_lines(records).select(
        *RECORD_ID, epoch_floor(F.col("ts"), 3600).alias("hour"), token_value(F.col("line"), "type").alias("type")
    )
    return narrow.dropDuplicates(RECORD_ID).groupBy("hour", "type").agg(F.count(F.lit(1)).alias("records"))


def failures_by_address(accounts: DataFrame) -> DataFrame:
    """Failed logins per account and source address (``addr=`` of the first token
    starting with it; a null address is a group of its own)."""
    return (
        accounts.withColumn("addr", token_value(F.col("line"), "addr"))
        .groupBy("account", "addr")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def daily_spread(rows: DataFrame, key: str, item: str, items_col: str) -> DataFrame:
    """Per ``key`` and UTC day of ``ts``: rows (``failures``), distinct non-null
    ``item`` values (``items_col``), and the item with most rows (ties to the smaller
    item) as ``top_<item>`` with its share of the key's rows.

    Rows with a null item count as failures but not as an item. Two partially
    combined aggregations and no distinct aggregate, so a hot key sends one row per
    (task, item) through the first shuffle and one row per task through the second."""
    per_item = (
        rows.select(key, utc_date(F.col("ts")).alias("day"), item)
        .groupBy(key, "day", item)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    top = F.min_by(F.struct(item, "_n"), F.when(F.col(item).isNotNull(), F.struct(F.bitwise_not("_n"), item)))
    return (
        per_item.groupBy(key, "day")
        .agg(F.sum("_n").cast("bigint").alias("failures"), F.count(item).alias(items_col), top.alias("_top"))
        .select(
            "day",
            key,
            "failures",
            items_col,
            F.col(f"_top.{item}").alias(f"top_{item}"),
            (F.col("_top._n") / F.col("failures")).alias("top_share"),
        )
    )


def failure_sources(accounts: DataFrame) -> DataFrame:
    """Per account and UTC day: failed logins, distinct source addresses, and the
    address with most failures (ties to the smaller address) with its share.

    Many addresses with small shares point at distributed guessing; one address with
    the whole share at a single source. Rows without an address count as failures but
    not as an address; rows with an empty account are left out."""
    with_addr = accounts.where(F.col("account") != "").select(
        "account", "ts", token_value(F.col("line"), "addr").alias("addr")
    )
    return daily_spread(with_addr, "account", "addr", "addresses")


def address_spread(accounts: DataFrame) -> DataFrame:
    """Per source address and UTC day: failed logins, distinct accounts tried, and the
    account with most failures (ties to the smaller account) with its share.

    One address failing against many accounts, each a small share, is password
    spraying; the view is the transpose of :func:`failure_sources`. Rows without an
    address are left out; rows with an empty account count as failures but not as an
    account."""
    with_addr = accounts.select(
        F.when(F.col("account") != "", F.col("account")).alias("account"),
        "ts",
        token_value(F.col("line"), "addr").alias("addr"),
    ).where(F.col("addr").isNotNull())
    return daily_spread(with_addr, "addr", "account", "accounts")


def top_accounts(accounts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most failures, ties by account in binary order.

    The per-account counts come from a partially aggregated group-by; the top-k is a
    take-ordered over those counts, so no task ever holds more than ``k`` rows per input
    partition."""
    counts = accounts.where(F.col("account") != "").groupBy("account").agg(F.count(F.lit(1)).alias("failures"))
    top = counts.orderBy(F.col("failures").desc(), F.col("account").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("failures").desc(), F.col("account").asc()))
    return top.select(rank.cast("int").alias("rank"), "account", "failures")


def daily_counts(accounts: DataFrame) -> DataFrame:
    """Failed logins per account and UTC day (tumbling daily windows)."""
    return (
        accounts.groupBy(utc_date(F.col("ts")).alias("day"), "account")
        .agg(F.count(F.lit(1)).alias("failures"))
        .select("day", "account", "failures")
    )


def hourly_distinct_accounts(accounts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts with failed logins per UTC hour (HyperLogLog++)."""
    return (
        accounts.where(F.col("account") != "")
        .groupBy(epoch_floor(F.col("ts"), 3600).alias("hour"))
        .agg(F.approx_count_distinct("account", rsd).cast("double").alias("accounts"))
    )


def heavy_hitters(rows: DataFrame, key: str, share: float, count_col: str) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counts come from a partially aggregated group-by, so a hot key costs one row per
    map task in the shuffle. The total is a scalar subquery over the same counts."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    total = counts.select(F.sum(count_col)).scalar()
    return counts.where(F.col(count_col) >= F.lit(share) * total).select(key, F.col(count_col).cast("double"))


def ingest_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per partition: median, 90th and 99th percentile of the delay in whole
    milliseconds from the audit stamp to the record time (may be negative), over
    distinct records. The delay is computed before the de-duplication shuffle."""
    lines = record_lines(records)
    stamped = lines.select(*RECORD_ID, "ts", audit_time(F.col("line")).alias("_audit")).where(
        F.col("_audit").isNotNull()
    )
    delay = F.floor((F.unix_micros(F.col("ts")) - F.unix_micros(F.col("_audit"))) / 1000).cast("bigint")
    distinct = stamped.select(*RECORD_ID, delay.alias("delay_ms")).dropDuplicates(RECORD_ID)
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        distinct.groupBy("partition")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
        .select(
            "partition",
            "records",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p90_ms"),
            F.col("_q")[2].alias("p99_ms"),
        )
    )


def host_failure_counts(log_lines: DataFrame) -> DataFrame:
    """Failed logins per host and account straight from log file lines; every line
    counts, including one repeated across a rotation."""
    failed = log_lines.where(is_failed_login(F.col("line"))).select(
        "host", first_token_account(F.col("line")).alias("account"), audit_time(F.col("line")).alias("_audit")
    ).where(F.col("account").isNotNull())
    return failed.groupBy("host", "account").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("_audit").alias("first_audit"),
        F.max("_audit").alias("last_audit"),
    )


def log_file_inventory(log_lines: DataFrame) -> DataFrame:
    """Per host and log file: lines, empty lines, modification time and audit time range."""
    return (
        log_lines.select("host", "file_path", "file_mtime", "line", audit_time(F.col("line")).alias("_audit"))
        .groupBy("host", "file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("line") == "").alias("empty_lines"),
            F.max("file_mtime").alias("file_mtime"),
            F.min("_audit").alias("first_audit"),
            F.max("_audit").alias("last_audit"),
        )
    )


def incident_timelines(records: DataFrame, bursts: DataFrame, after: str = "1 hour", slot: int = 3600) -> DataFrame:
    """What the source addresses of each burst of failed logins did from its start until
    ``after`` its end: ``incident_account, burst_start, partition, offset, ts, type,
    account, addr, res``.

    Bursts without a known address have no rows. Times meet in slots of ``slot`` seconds,
    so that a busy address or account spreads over many tasks."""

    def slots(start: str, end: str):
        return F.explode(F.sequence(F.floor(F.unix_seconds(start) / slot), F.floor(F.unix_seconds(end) / slot))).alias("slot")

    here = F.floor(F.unix_seconds("ts") / slot).alias("slot")
    named = F.coalesce(~F.col("addr").isin("", "?"), F.lit(False))
    failed = failed_login_accounts(records, dedup=False).select(
        F.col("account").alias("incident_account"), "ts", field_value(F.col("line"), "addr").alias("addr"), here
    ).where(named)
    incidents = bursts.select(F.col("account").alias("incident_account"), "burst_start", "burst_end")
    sources = failed.join(incidents.select("*", slots("burst_start", "burst_end")), ["incident_account", "slot"])
    sources = sources.where("burst_start <= ts and ts < burst_end").select("incident_account", "burst_start", "burst_end", "addr").distinct()
    sources = sources.withColumn("until", F.col("burst_end") + F.expr(f"interval {after}"))
    events = parse_audit_records(record_lines(records).withColumn("time", F.col("ts"))).where(named)
    events = events.select(*RECORD_ID, F.col("time").alias("ts"), "type", "account", "addr", "res").select("*", here)
    found = events.join(sources.select("incident_account", "burst_start", "until", "addr", slots("burst_start", "until")), ["addr", "slot"])
    found = found.where("burst_start <= ts and ts < until").dropDuplicates(["incident_account", "burst_start", *RECORD_ID])
    return found.select("incident_account", "burst_start", "partition", "offset", "ts", "type", "account", "addr", "res")
