"""Jobs over the audit topic (``audit_records``) and the hosts' audit log files
(``log_lines``)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loom.functions.audit import utc_date
from loom.operators import audit as ops
from loom.operators import groups
from loom.operators import topics as topic_ops
from loom.session import balanced, read_table, work_dir

THRESHOLD = 5
WINDOW = "30 seconds"
SLIDE = "5 seconds"
LOOKBACK_SECONDS = 300


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "audit_records")


def record_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload line and record time of every distinct audit record with a payload."""
    return topic_ops.record_values(_records(spark, base_dir)).select("partition", "offset", "line", "ts")


def failed_login_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit lines containing USER_LOGIN, failed and acct (exact case, anywhere)."""
    return ops.failed_login_lines(_records(spark, base_dir)).select("partition", "offset", "ts", "line")


def failed_login_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account of every failed-login record by the first-token rule."""
    return ops.failed_login_accounts(_records(spark, base_dir)).select("partition", "offset", "ts", "account")


def sliding_failure_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed logins per account over 30-second windows sliding every 5 seconds."""
    accounts = ops.failed_login_accounts(_records(spark, base_dir))
    return ops.sliding_counts(accounts, size=WINDOW, slide=SLIDE)


def anomalous_account_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account windows with at least 5 failed logins and a non-empty account."""
    return ops.at_least(sliding_failure_counts(spark, base_dir), THRESHOLD)


def login_alert_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts and alerted accounts for several window lengths and thresholds, to choose
    the detector's parameters."""
    return ops.alert_tuning(ops.failed_login_accounts(_records(spark, base_dir)))


def alert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert sentence of every anomalous account window."""
    windows = anomalous_account_windows(spark, base_dir)
    return ops.with_alert_messages(windows).select("account", "window_start", "message")


def login_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch login anomaly detection over the whole topic, with alert sentences."""
    return ops.login_anomalies(_records(spark, base_dir), THRESHOLD, WINDOW, SLIDE).select(
        "window_start", "window_end", "account", "failures", "message"
    )


def login_anomaly_backfill(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Detect anomalies over the topic as one batch and store the alerts in a table
    partitioned by the UTC day of ``window_start``.

    Only ``days`` are replaced, also those left without alerts; without ``days``, all
    those that have alerts now."""
    out_dir = out_dir or work_dir(spark, "login-alerts")
    alerts = login_anomalies(spark, base_dir).withColumn("day", utc_date(F.col("window_start")))
    write_days(alerts, out_dir, days)
    return read_days(spark, out_dir, alerts.schema).select("window_start", "window_end", "account", "failures", "message")


def write_days(alerts: DataFrame, out_dir: str, days: Sequence[dt.date] | None = None) -> None:
    """Write rows into ``out_dir`` partitioned by ``day``, replacing only ``days``, or
    the days present in ``alerts``.

    Spark replaces a partition only if it gets a row, so each of ``days`` gets one without
    an account, which :func:`read_days` leaves out. The rebalance hint groups a day's rows
    into few tasks, so each day gets few files, and lets adaptive execution split a day
    with many alerts across several tasks instead of writing it from one."""
    if days is not None:
        marks = alerts.sparkSession.createDataFrame([(day,) for day in days], "day date")
        alerts = alerts.where(F.col("day").isin(*days)).unionByName(marks, allowMissingColumns=True)
    (
        alerts.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(out_dir)
    )


def read_days(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The alerts stored by :func:`write_days`; the schema is given because there may be
    no file at all."""
    return spark.read.schema(schema).parquet(out_dir).where(F.col("account").isNotNull())


def login_anomalies_audit_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login anomalies windowed on the audit stamp inside each line."""
    return ops.login_anomalies(_records(spark, base_dir), THRESHOLD, WINDOW, SLIDE, time="audit").select(
        "window_start", "window_end", "account", "failures"
    )


def failed_login_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlapping anomalous windows of an account merged into one burst each."""
    return ops.failure_bursts(anomalous_account_windows(spark, base_dir)).select(
        "account", "burst_start", "burst_end", "windows", "peak_failures"
    )


def incident_timelines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the source addresses of each burst of failed logins did during it and in the
    hour after: whether they got in."""
    return ops.incident_timelines(read_table(spark, base_dir, "audit_records"), failed_login_bursts(spark, base_dir))


def audit_record_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct audit record parsed into its main fields."""
    return ops.parsed_records(balanced(_records(spark, base_dir)))


def audit_type_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct audit records per UTC hour and audit record type."""
    return ops.hourly_type_counts(balanced(_records(spark, base_dir)))


def failed_logins_by_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed logins per account and source address."""
    return ops.failures_by_address(ops.failed_login_accounts(_records(spark, base_dir)))


def attack_source_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source addresses that tried common accounts in the same hour, as groups."""
    return groups.attack_source_groups(ops.failed_login_accounts(_records(spark, base_dir), dedup=False))


def failed_login_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and day: failures, distinct source addresses and the top address's share."""
    return ops.failure_sources(ops.failed_login_accounts(_records(spark, base_dir)))


def failed_login_address_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source address and day: failures, distinct accounts tried and the top account's share."""
    return ops.address_spread(ops.failed_login_accounts(_records(spark, base_dir)))


def logins_after_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logins after at least 5 failed logins of the account in the 5 minutes before."""
    records = _records(spark, base_dir)
    # An account's own name may hold "failed": its successes are no failures.
    succeeded = F.coalesce(F.col("value").cast("string").contains("res=success"), F.lit(False))
    return ops.logins_after_failures(
        ops.failed_login_accounts(records.where(~succeeded)), ops.successful_logins(records), THRESHOLD, LOOKBACK_SECONDS
    )


def top_failed_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten accounts with the most failed logins."""
    return ops.top_accounts(ops.failed_login_accounts(_records(spark, base_dir)), 10)


def failed_login_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed logins per account and UTC day."""
    return ops.daily_counts(ops.failed_login_accounts(_records(spark, base_dir)))


def distinct_failed_accounts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct failing accounts per UTC hour."""
    return ops.hourly_distinct_accounts(ops.failed_login_accounts(_records(spark, base_dir)))


def heavy_hitter_accounts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts holding at least 1% of all failed logins."""
    accounts = ops.failed_login_accounts(_records(spark, base_dir)).where(F.col("account") != "")
    return ops.heavy_hitters(accounts, "account", 0.01, "failures")


def audit_ingest_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition, quantiles of the delay from audit stamp to record time."""
    return ops.ingest_delay_quantiles(balanced(_records(spark, base_dir)))


def topic_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offset gaps, null payloads, time range, disorder."""
    return topic_ops.partition_summary(_records(spark, base_dir))


def host_failed_login_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed logins per host and account straight from the hosts' log files."""
    return ops.host_failure_counts(read_table(spark, base_dir, "log_lines"))


def log_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, empty lines, modification time and audit time range of every log file."""
    return ops.log_file_inventory(read_table(spark, base_dir, "log_lines"))


# Reference SQL (DuckDB, input tables as views by name) stating what the jobs above
# return; the test suite compares each job with its statement.

SEPARATORS_RE = r"[\t\n\x0B\f\r +]"

DISTINCT_LINES_CTE = """
rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
        topic, "partition", "offset", "timestamp" AS ts, decode(value) AS line
    FROM audit_records WHERE value IS NOT NULL
)"""

FAILED_ACCOUNTS_CTE = (
    DISTINCT_LINES_CTE
    + """,
fl AS (
    SELECT * FROM rec
    WHERE contains(line, 'USER_LOGIN') AND contains(line, 'failed') AND contains(line, 'acct')
),
acc AS (
    SELECT "partition", "offset", ts, line,
        string_split(regexp_replace(
            list_filter(string_split_regex(line, '"""
    + SEPARATORS_RE
    + """'), lambda t: contains(t, 'acct'))[1],
            '=+$', ''), '=')[2] AS account
    FROM fl
),
fa AS (SELECT * FROM acc WHERE account IS NOT NULL)"""
)

SLIDING_CTE = (
    FAILED_ACCOUNTS_CTE
    + """,
sw AS (
    SELECT make_timestamp((epoch_us(ts) // 5000000) * 5000000 - i * 5000000) AS window_start, account
    FROM fa, range(6) r(i)
),
sc AS (
    SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, account, count(*) AS failures
    FROM sw GROUP BY ALL
),
anom AS (SELECT * FROM sc WHERE failures >= 5 AND account <> '')"""
)

RECORD_VALUES_SQL = f"""WITH {DISTINCT_LINES_CTE}
SELECT "partition", "offset", line, ts FROM rec"""

FAILED_LOGIN_LINES_SQL = f"""WITH {FAILED_ACCOUNTS_CTE}
SELECT "partition", "offset", ts, line FROM fl"""

FAILED_LOGIN_ACCOUNTS_SQL = f"""WITH {FAILED_ACCOUNTS_CTE}
SELECT "partition", "offset", ts, account FROM fa"""

SLIDING_FAILURE_COUNTS_SQL = f"""WITH {SLIDING_CTE}
SELECT window_start, window_end, account, failures FROM sc"""

ANOMALOUS_ACCOUNT_WINDOWS_SQL = f"""WITH {SLIDING_CTE}
SELECT window_start, window_end, account, failures FROM anom"""

LOGIN_ALERT_TUNING_SQL = f"""WITH {FAILED_ACCOUNTS_CTE},
len AS (SELECT unnest([10, 30, 60, 300]) AS window_seconds),
th AS (SELECT unnest([3, 5, 10, 20]) AS threshold),
st AS (
    SELECT window_seconds, account, epoch_us(ts) // 5000000 - unnest(range(window_seconds // 5)) AS slot
    FROM fa, len WHERE account <> ''
),
wc AS (SELECT window_seconds, account, slot, count(*) AS n FROM st GROUP BY ALL)
SELECT len.window_seconds, threshold, count(account) AS alerts, count(DISTINCT account) AS accounts
FROM len CROSS JOIN th LEFT JOIN wc ON wc.window_seconds = len.window_seconds AND n >= threshold GROUP BY ALL"""

ALERT_MESSAGES_SQL = f"""WITH {SLIDING_CTE}
SELECT account, window_start,
    'user accountname= ' || account || ', number of failed login attempts=' || failures::VARCHAR AS message
FROM anom"""

LOGIN_ANOMALIES_SQL = f"""WITH {SLIDING_CTE}
SELECT window_start, window_end, account, failures,
    'user accountname= ' || account || ', number of failed login attempts=' || failures::VARCHAR AS message
FROM anom"""

LOGIN_ANOMALIES_AUDIT_TIME_SQL = f"""WITH {FAILED_ACCOUNTS_CTE},
st AS (
    SELECT account, regexp_extract(line, 'msg=audit\\(([0-9]+)\\.([0-9]{{3}}):', ['s', 'ms']) AS m FROM fa
),
stamped AS (
    SELECT account, TRY_CAST(m.s AS BIGINT) * 1000000 + TRY_CAST(m.ms AS BIGINT) * 1000 AS us FROM st WHERE m.s <> ''
),
sw AS (
    SELECT make_timestamp((us // 5000000) * 5000000 - i * 5000000) AS window_start, account
    FROM stamped, range(6) r(i)
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, account, count(*) AS failures
FROM sw GROUP BY ALL HAVING count(*) >= 5 AND account <> ''"""

FAILED_LOGIN_BURSTS_SQL = f"""WITH {SLIDING_CTE},
o AS (
    SELECT *, max(window_end) OVER (PARTITION BY account ORDER BY window_start, window_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
    FROM anom
),
b AS (
    SELECT *, sum(CASE WHEN prior_end IS NULL OR window_start > prior_end THEN 1 ELSE 0 END)
        OVER (PARTITION BY account ORDER BY window_start, window_end ROWS UNBOUNDED PRECEDING) AS burst
    FROM o
)
SELECT account, min(window_start) AS burst_start, max(window_end) AS burst_end, count(*) AS windows,
    max(failures) AS peak_failures
FROM b GROUP BY account, burst"""

AUDIT_TYPE_HOURLY_COUNTS_SQL = f"""WITH {DISTINCT_LINES_CTE},
t AS (
    SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS hour,
        list_filter(string_split(line, ' '), lambda x: starts_with(x, 'type='))[1] AS tok
    FROM rec
)
SELECT hour, substr(tok, 6) AS type, count(*) AS records FROM t GROUP BY ALL"""

FAILED_LOGINS_BY_ADDRESS_SQL = f"""WITH {FAILED_ACCOUNTS_CTE},
a AS (
    SELECT account, ts, substr(list_filter(string_split(line, ' '), lambda x: starts_with(x, 'addr='))[1], 6) AS addr
    FROM fa
)
SELECT account, addr, count(*) AS failures, min(ts) AS first_ts, max(ts) AS last_ts FROM a GROUP BY ALL"""

TOP_FAILED_ACCOUNTS_SQL = f"""WITH {FAILED_ACCOUNTS_CTE},
c AS (SELECT account, count(*) AS failures FROM fa WHERE account <> '' GROUP BY account),
r AS (SELECT row_number() OVER (ORDER BY failures DESC, account COLLATE "binary") AS rank, account, failures FROM c)
SELECT rank::INTEGER AS rank, account, failures FROM r WHERE rank <= 10"""

ATTACK_SOURCE_GROUPS_SQL = f"""WITH RECURSIVE {FAILED_ACCOUNTS_CTE},
t AS (
    SELECT DISTINCT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS hour, account,
        list_filter(string_split(line, ' '), lambda x: starts_with(x, 'addr='))[1][6:] AS addr
    FROM fa WHERE account <> ''
),
g AS (SELECT * FROM t WHERE addr NOT IN ('', '?')),
reach AS (
    SELECT DISTINCT hour, addr, addr AS other FROM g
    UNION
    SELECT r.hour, r.addr, y.addr FROM reach r
    JOIN g x ON x.hour = r.hour AND x.addr = r.other JOIN g y ON y.hour = x.hour AND y.account = x.account
)
SELECT r.hour, r.addr, min(r.other) AS group_addr, count(DISTINCT r.other) AS addresses,
    count(DISTINCT g.account) AS accounts
FROM reach r JOIN g ON g.hour = r.hour AND g.addr = r.other GROUP BY r.hour, r.addr"""

FAILED_LOGIN_SOURCES_SQL = f"""WITH {FAILED_ACCOUNTS_CTE},
a AS (
    SELECT account, make_timestamp((epoch_us(ts) // 86400000000) * 86400000000)::DATE AS day,
        substr(list_filter(string_split(line, ' '), lambda x: starts_with(x, 'addr='))[1], 6) AS addr
    FROM fa WHERE account <> ''
),
n AS (SELECT account, day, addr, count(*) AS n FROM a GROUP BY ALL)
SELECT day, account, sum(n)::BIGINT AS failures, count(addr) AS addresses,
    first(addr ORDER BY n DESC, addr) FILTER (WHERE addr IS NOT NULL) AS top_addr,
    (first(n ORDER BY n DESC, addr) FILTER (WHERE addr IS NOT NULL)) / sum(n) AS top_share
FROM n GROUP BY account, day"""

FAILED_LOGIN_ADDRESS_SPREAD_SQL = f"""WITH {FAILED_ACCOUNTS_CTE},
a AS (
    SELECT nullif(account, '') AS account,
        make_timestamp((epoch_us(ts) // 86400000000) * 86400000000)::DATE AS day,
        substr(list_filter(string_split(line, ' '), lambda x: starts_with(x, 'addr='))[1], 6) AS addr
    FROM fa
),
n AS (SELECT addr, day, account, count(*) AS n FROM a WHERE addr IS NOT NULL GROUP BY ALL)
SELECT day, addr, sum(n)::BIGINT AS failures, count(account) AS accounts,
    first(account ORDER BY n DESC, account) FILTER (WHERE account IS NOT NULL) AS top_account,
    (first(n ORDER BY n DESC, account) FILTER (WHERE account IS NOT NULL)) / sum(n) AS top_share
FROM n GROUP BY addr, day"""

LOGINS_AFTER_FAILURES_SQL = (
    "WITH "
    + FAILED_ACCOUNTS_CTE
    + """,
sl AS (
    SELECT "partition", "offset", ts,
        string_split(regexp_replace(
            list_filter(string_split_regex(line, '"""
    + SEPARATORS_RE
    + """'), lambda t: contains(t, 'acct'))[1],
            '=+$', ''), '=')[2] AS account,
        substr(list_filter(string_split(line, ' '), lambda x: starts_with(x, 'addr='))[1], 6) AS addr
    FROM rec
    WHERE contains(line, 'USER_LOGIN') AND contains(line, 'res=success') AND contains(line, 'acct')
)
SELECT sl.account, sl.ts AS login_ts, sl."partition", sl."offset", sl.addr, count(*) AS failures_before
FROM sl JOIN fa ON fa.account = sl.account AND NOT contains(fa.line, 'res=success') AND fa.ts >= sl.ts - INTERVAL 300 SECOND AND fa.ts < sl.ts
WHERE sl.account <> ''
GROUP BY ALL
HAVING count(*) >= 5"""
)

FAILED_LOGIN_DAILY_COUNTS_SQL = f"""WITH {FAILED_ACCOUNTS_CTE}
SELECT make_timestamp((epoch_us(ts) // 86400000000) * 86400000000)::DATE AS day, account, count(*) AS failures
FROM fa GROUP BY ALL"""

TOPIC_PARTITION_SUMMARY_SQL = """WITH d AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS ts, value
    FROM audit_records
),
o AS (
    SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM d
)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
    max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
    count(*) FILTER (WHERE value IS NULL) AS null_values, min(ts) AS min_ts, max(ts) AS max_ts,
    count(*) FILTER (WHERE ts < prior_max) AS out_of_order
FROM o GROUP BY topic, "partition\""""

HOST_FAILED_LOGIN_COUNTS_SQL = (
    """WITH f AS (
    SELECT host, line,
        string_split(regexp_replace(
            list_filter(string_split_regex(line, '"""
    + SEPARATORS_RE
    + """'), lambda t: contains(t, 'acct'))[1],
            '=+$', ''), '=')[2] AS account,
        regexp_extract(line, 'msg=audit\\(([0-9]+)\\.([0-9]{3}):', ['s', 'ms']) AS m
    FROM log_lines
    WHERE contains(line, 'USER_LOGIN') AND contains(line, 'failed') AND contains(line, 'acct')
),
g AS (
    SELECT host, account,
        CASE WHEN m.s <> '' THEN make_timestamp(TRY_CAST(m.s AS BIGINT) * 1000000 + TRY_CAST(m.ms AS BIGINT) * 1000) END AS audit
    FROM f WHERE account IS NOT NULL
)
SELECT host, account, count(*) AS failures, min(audit) AS first_audit, max(audit) AS last_audit
FROM g GROUP BY ALL"""
)

LOG_FILE_INVENTORY_SQL = """WITH f AS (
    SELECT host, file_path, file_mtime, line,
        regexp_extract(line, 'msg=audit\\(([0-9]+)\\.([0-9]{3}):', ['s', 'ms']) AS m
    FROM log_lines
),
g AS (
    SELECT *, CASE WHEN m.s <> '' THEN make_timestamp(TRY_CAST(m.s AS BIGINT) * 1000000 + TRY_CAST(m.ms AS BIGINT) * 1000) END AS audit
    FROM f
)
SELECT host, file_path, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines,
    max(file_mtime) AS file_mtime, min(audit) AS first_audit, max(audit) AS last_audit
FROM g GROUP BY ALL"""

AUDIT_RECORD_PARSE_SQL = f"""WITH {DISTINCT_LINES_CTE},
t AS (
    SELECT "partition", "offset", line, string_split(line, ' ') AS toks,
        regexp_extract(line, 'msg=audit\\(([0-9]+)\\.([0-9]{{3}}):([0-9]+)\\):', ['s', 'ms', 'serial']) AS m
    FROM rec
),
v AS (
    SELECT "partition", "offset", m,
        CASE WHEN starts_with(toks[1], 'node=') THEN substr(toks[1], 6) END AS node,
        substr(list_filter(toks, lambda x: starts_with(x, 'type='))[1], 6) AS type,
        nullif(substr(list_filter(toks, lambda x: starts_with(x, 'acct='))[1], 6), '') AS a0,
        nullif(substr(list_filter(toks, lambda x: starts_with(x, 'addr='))[1], 6), '') AS d0,
        nullif(substr(list_filter(toks, lambda x: starts_with(x, 'res='))[1], 5), '') AS r0,
        nullif(substr(list_filter(toks, lambda x: starts_with(x, 'exe='))[1], 5), '') AS e0
    FROM t
),
c AS (
    SELECT *,
        regexp_replace(a0, '''$', '') AS a1, regexp_replace(d0, '''$', '') AS d1,
        regexp_replace(r0, '''$', '') AS r1, regexp_replace(e0, '''$', '') AS e1
    FROM v
)
SELECT "partition", "offset", node, type,
    CASE WHEN m.s <> '' THEN make_timestamp(TRY_CAST(m.s AS BIGINT) * 1000000 + TRY_CAST(m.ms AS BIGINT) * 1000) END AS audit_time,
    CASE WHEN m.s <> '' THEN TRY_CAST(m.serial AS BIGINT) END AS serial,
    CASE WHEN length(a1) >= 2 AND starts_with(a1, '"') AND ends_with(a1, '"') THEN a1[2:-2]
         WHEN regexp_full_match(a1, '([0-9A-F]{{2}})+') THEN decode(unhex(a1))
         ELSE a1 END AS account,
    CASE WHEN length(d1) >= 2 AND starts_with(d1, '"') AND ends_with(d1, '"') THEN d1[2:-2] ELSE d1 END AS addr,
    CASE WHEN length(r1) >= 2 AND starts_with(r1, '"') AND ends_with(r1, '"') THEN r1[2:-2] ELSE r1 END AS res,
    CASE WHEN length(e1) >= 2 AND starts_with(e1, '"') AND ends_with(e1, '"') THEN e1[2:-2] ELSE e1 END AS exe
FROM c"""

INCIDENT_TIMELINES_SQL = f"""WITH burst AS ({FAILED_LOGIN_BURSTS_SQL}),
parsed AS ({AUDIT_RECORD_PARSE_SQL}),
stamp AS (SELECT DISTINCT "partition", "offset", "timestamp" AS ts FROM audit_records),
event AS (SELECT * FROM parsed JOIN stamp USING ("partition", "offset") WHERE addr NOT IN ('', '?')),
failed AS ({FAILED_LOGIN_ACCOUNTS_SQL}),
source AS (
    SELECT DISTINCT b.account AS incident_account, burst_start, burst_end, e.addr
    FROM burst b JOIN failed f ON f.account = b.account AND f.ts >= burst_start AND f.ts < burst_end
    JOIN event e ON e."partition" = f."partition" AND e."offset" = f."offset"
)
SELECT incident_account, burst_start, "partition", "offset", ts, type, account, addr, res
FROM source JOIN event USING (addr) WHERE ts >= burst_start AND ts < burst_end + INTERVAL 1 HOUR"""
