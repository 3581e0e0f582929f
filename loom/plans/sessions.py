"""Jobs over the topic of login session records (``session_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loom.operators import sessions as ops
from loom.session import read_table, stream_table, work_dir
from loom.streaming.addresses import read_new_addresses, watch_addresses
from loom.streaming.batches import run_to_end


def audit_session_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each account's login sessions lasted."""
    return ops.session_lengths(read_table(spark, base_dir, "session_records"))


def session_command_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every command with the account and address of the session it ran in."""
    return ops.command_trail(read_table(spark, base_dir, "session_records"))


def missing_audit_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps in each host's serial numbers: records lost on the way or deleted."""
    return ops.missing_serials(read_table(spark, base_dir, "session_records"))


def shared_account_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When accounts had sessions open from several addresses at once: shared or stolen
    passwords."""
    return ops.shared_periods(read_table(spark, base_dir, "session_records"))


def login_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unusual each login's host, address and hour are for its account."""
    return ops.login_risks(read_table(spark, base_dir, "session_records"))


def new_address_logins(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Accounts that opened a session from an address they never used before, found by
    streaming the topic.

    Called again with the same ``out_dir`` and ``checkpoint``, it adds what is new."""
    root = work_dir(spark, "new-addresses")
    out_dir, checkpoint = out_dir or f"{root}/known", checkpoint or f"{root}/checkpoint"
    run_to_end(watch_addresses(stream_table(spark, base_dir, "session_records"), out_dir, checkpoint))
    return read_new_addresses(spark, out_dir)


# Reference SQL (DuckDB, input tables as views by name) stating what the jobs return.

SESSIONS_CTE = """
rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", string_split(decode(value), ' ') AS toks,
        regexp_extract(decode(value), 'msg=audit\\(([0-9]+)\\.([0-9]{3}):([0-9]+)\\):', ['s', 'ms', 'serial']) AS m
    FROM session_records WHERE value IS NOT NULL
),
v AS (
    SELECT "partition", "offset", m, CASE WHEN starts_with(toks[1], 'node=') THEN toks[1][6:] END AS node,
        list_filter(toks, lambda x: starts_with(x, 'type='))[1][6:] AS type,
        list_filter(toks, lambda x: starts_with(x, 'ses='))[1][5:] AS ses,
        regexp_replace(nullif(list_filter(toks, lambda x: starts_with(x, 'acct='))[1][6:], ''), '''$', '') AS a,
        regexp_replace(nullif(list_filter(toks, lambda x: starts_with(x, 'cmd='))[1][5:], ''), '''$', '') AS c,
        regexp_replace(nullif(list_filter(toks, lambda x: starts_with(x, 'addr='))[1][6:], ''), '''$', '') AS d
    FROM rec
),
p AS (
    SELECT "partition", "offset", node, type, ses, ses NOT IN ('', '4294967295') AS in_session,
        CASE WHEN m.s <> '' THEN make_timestamp(m.s::BIGINT * 1000000 + m.ms::BIGINT * 1000) END AS audit_time,
        CASE WHEN m.s <> '' THEN TRY_CAST(m.serial AS BIGINT) END AS serial,
        CASE WHEN length(a) >= 2 AND a[1] = '"' AND a[-1] = '"' THEN a[2:-2]
             WHEN regexp_full_match(a, '([0-9A-F]{2})+') THEN decode(unhex(a)) ELSE a END AS account,
        CASE WHEN length(c) >= 2 AND c[1] = '"' AND c[-1] = '"' THEN c[2:-2]
             WHEN regexp_full_match(c, '([0-9A-F]{2})+') THEN decode(unhex(c)) ELSE c END AS command,
        CASE WHEN length(d) >= 2 AND d[1] = '"' AND d[-1] = '"' THEN d[2:-2] ELSE d END AS addr
    FROM v
)"""

AUDIT_SESSION_LENGTHS_SQL = f"""WITH {SESSIONS_CTE},
l AS (
    SELECT node, ses, account, min(audit_time) FILTER (WHERE type = 'USER_START') AS opened,
        max(audit_time) FILTER (WHERE type = 'USER_END') AS closed
    FROM p WHERE type IN ('USER_START', 'USER_END') AND in_session AND account IS NOT NULL AND audit_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, epoch_ms(closed) - epoch_ms(opened) AS duration_ms FROM l"""

SESSION_COMMAND_TRAIL_SQL = f"""WITH {SESSIONS_CTE},
s AS (
    SELECT DISTINCT ON (node, ses) node, ses, account, addr FROM p
    WHERE type = 'USER_START' AND in_session AND audit_time IS NOT NULL AND node IS NOT NULL
    ORDER BY node, ses, audit_time, serial NULLS FIRST, "partition", "offset"
)
SELECT "partition", "offset", p.node, p.ses, audit_time, command, s.account, s.addr
FROM p LEFT JOIN s ON s.node = p.node AND s.ses = p.ses WHERE type = 'USER_CMD'"""

NEW_ADDRESS_LOGINS_SQL = f"""WITH {SESSIONS_CTE},
f AS (
    SELECT account, addr, min(audit_time) AS first_seen FROM p
    WHERE type = 'USER_START' AND account IS NOT NULL AND addr <> '?' AND audit_time IS NOT NULL GROUP BY ALL
),
k AS (SELECT *, rank() OVER (PARTITION BY account ORDER BY first_seen) - 1 AS known_addresses FROM f)
SELECT * FROM k WHERE known_addresses >= 1"""

MISSING_AUDIT_SERIALS_SQL = f"""WITH {SESSIONS_CTE},
n AS (
    SELECT node, serial, min(audit_time) AS earliest, max(audit_time) AS latest
    FROM p WHERE node IS NOT NULL AND serial IS NOT NULL GROUP BY ALL
),
g AS (
    SELECT *, lead(serial) OVER w AS next_serial, lead(earliest) OVER w AS next_time
    FROM n WINDOW w AS (PARTITION BY node ORDER BY serial)
)
SELECT node, serial + 1 AS first_missing, next_serial - 1 AS last_missing, next_serial - serial - 1 AS missing,
    latest AS time_before, next_time AS time_after
FROM g WHERE next_serial > serial + 1"""

SHARED_ACCOUNT_PERIODS_SQL = f"""WITH {SESSIONS_CTE},
s AS (
    SELECT node, ses, account, min(audit_time) FILTER (WHERE type = 'USER_START') AS opened,
        max(audit_time) FILTER (WHERE type = 'USER_END') AS closed,
        first(addr ORDER BY audit_time, serial NULLS FIRST, "partition", "offset") FILTER (WHERE type = 'USER_START') AS addr
    FROM p WHERE type IN ('USER_START', 'USER_END') AND in_session AND account IS NOT NULL AND audit_time IS NOT NULL
    GROUP BY ALL
),
k AS (SELECT * FROM s WHERE opened < closed AND addr NOT IN ('', '?')),
t AS (SELECT account, opened AS moment FROM k UNION SELECT account, closed FROM k),
g AS (SELECT account, moment, lead(moment) OVER (PARTITION BY account ORDER BY moment) AS until FROM t),
c AS (
    SELECT g.account, moment, until FROM g JOIN k ON k.account = g.account AND opened <= moment AND moment < closed
    GROUP BY ALL HAVING count(DISTINCT addr) >= 2
),
b AS (SELECT *, lag(until) OVER (PARTITION BY account ORDER BY moment) IS DISTINCT FROM moment AS begins FROM c),
i AS (SELECT *, sum(begins::INT) OVER (PARTITION BY account ORDER BY moment) AS island FROM b),
r AS (SELECT account, min(moment) AS shared_from, max(until) AS shared_to FROM i GROUP BY account, island)
SELECT r.account, shared_from, shared_to, count(DISTINCT addr) AS addresses, count(DISTINCT row(node, ses)) AS sessions
FROM r JOIN k ON k.account = r.account AND opened < shared_to AND shared_from < closed GROUP BY ALL"""
