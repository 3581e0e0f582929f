"""Login sessions in audit records: their length, what ran in them, where they came from.

Sessions are told apart by host and session number (``ses=``), which every record of a
login carries. Failed logins and some others have the number of an unset session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.audit import clean_field, token_value, utc_date
from loom.operators.audit import parse_audit_records, record_lines
from loom.operators.topics import RECORD_ID

UNSET = "4294967295"
#: Groups that records without a session are spread over in a join.
SPREAD = 1000


def session_events(records: DataFrame, *types: str) -> DataFrame:
    """Parsed records of the given ``types`` with their session number ``ses`` and
    ``command`` (``cmd=``, read like an account). Copies of a record stay."""
    lines = record_lines(records).where(token_value(F.col("line"), "type").isin(*types))
    command = clean_field(token_value(F.col("line"), "cmd"), decode_hex=True)
    return parse_audit_records(lines.select("*", token_value(F.col("line"), "ses").alias("ses"), command.alias("command")))


def in_session() -> Column:
    """Whether a record names a session."""
    return F.coalesce(~F.col("ses").isin("", UNSET), F.lit(False))


def session_lengths(records: DataFrame) -> DataFrame:
    """When each account's sessions were opened and closed: ``node, ses, account, opened,
    closed, duration_ms``.

    A session without its start or end has a null there. A null host is a host of its
    own. Only extremes are kept, so copies and the order of arrival change nothing and
    records combine before the shuffle."""
    time = F.col("audit_time")
    used = session_events(records, "USER_START", "USER_END").where(in_session() & F.col("account").isNotNull() & time.isNotNull())
    found = used.groupBy("node", "ses", "account").agg(
        F.min(F.when(F.col("type") == "USER_START", time)).alias("opened"),
        F.max(F.when(F.col("type") == "USER_END", time)).alias("closed"),
    )
    return found.withColumn("duration_ms", F.unix_millis("closed") - F.unix_millis("opened"))


def session_starts(records: DataFrame) -> DataFrame:
    """The earliest start of each session on a known host: ``node, ses, account, addr``."""
    starts = session_events(records, "USER_START").where(in_session() & F.col("node").isNotNull() & F.col("audit_time").isNotNull())
    first = F.min_by(F.struct("account", "addr"), F.struct("audit_time", "serial", "partition", "offset"))
    return starts.groupBy("node", "ses").agg(first.alias("start")).select("node", "ses", "start.*")


def command_trail(records: DataFrame) -> DataFrame:
    """Every command with the account and address of the session it ran in: ``partition,
    offset, node, ses, audit_time, command, account, addr``.

    Commands without a known session start keep nulls. Those outside any session are
    spread over many groups, so that they don't meet in one task."""
    commands = session_events(records, "USER_CMD").select(*RECORD_ID, "node", "ses", "audit_time", "command").dropDuplicates(RECORD_ID)
    group = F.when(in_session(), 0).otherwise(1 + F.pmod(F.xxhash64("offset"), F.lit(SPREAD)))
    starts = session_starts(records).withColumn("_group", F.lit(0).cast("bigint"))
    joined = commands.withColumn("_group", group.cast("bigint")).join(starts, ["node", "ses", "_group"], "left")
    return joined.select("partition", "offset", "node", "ses", "audit_time", "command", "account", "addr")


def address_sightings(records: DataFrame) -> DataFrame:
    """Session starts with a known account, address and time: ``account, addr, audit_time``."""
    starts = session_events(records, "USER_START").select("account", "addr", "audit_time")
    return starts.where("account is not null and addr != '?' and audit_time is not null")


def new_addresses(first_seen: DataFrame) -> DataFrame:
    """Addresses that an account used after others: ``account, addr, first_seen,
    known_addresses``, from one row ``account, addr, first_seen`` for each pair.

    Addresses of earlier days are counted by day, and only those of one day are ordered,
    so an account with very many addresses doesn't fill one task."""
    days = first_seen.withColumn("_day", utc_date(F.col("first_seen")))
    before = Window.partitionBy("account").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = days.groupBy("account", "_day").agg(F.count(F.lit(1)).alias("_n"))
    daily = daily.select("account", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.rank().over(Window.partitionBy("account", "_day").orderBy("first_seen")) - 1
    known = days.withColumn("_within", within).join(daily, ["account", "_day"])
    known = known.withColumn("known_addresses", F.col("_before") + F.col("_within"))
    return known.where("known_addresses >= 1").select("account", "addr", "first_seen", "known_addresses")


def missing_serials(records: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Longest runs of serial numbers that a host's records skip: ``node, first_missing,
    last_missing, missing, time_before, time_after``.

    Serials are ordered in chunks of ``chunk``; the step from one chunk to the next comes
    from the chunks' first serials. So a busy host spreads over many tasks."""
    parsed = parse_audit_records(record_lines(records)).where("node is not null and serial is not null")
    seen = parsed.groupBy("node", "serial").agg(F.min("audit_time").alias("earliest"), F.max("audit_time").alias("latest"))
    seen = seen.withColumn("_chunk", F.floor(F.col("serial") / chunk)).withColumn("_at", F.struct("serial", "earliest"))
    firsts = seen.groupBy("node", "_chunk").agg(F.min("_at").alias("_first"))
    following = F.lead("_first").over(Window.partitionBy("node").orderBy("_chunk"))
    inside = F.lead("_at").over(Window.partitionBy("node", "_chunk").orderBy("serial"))
    steps = seen.withColumn("_inside", inside).join(firsts.select("node", "_chunk", following.alias("_following")), ["node", "_chunk"])
    steps = steps.withColumn("_next", F.coalesce("_inside", "_following"))
    return steps.where(F.col("_next.serial") - 1 > F.col("serial")).select(
        "node",
        (F.col("serial") + 1).alias("first_missing"),
        (F.col("_next.serial") - 1).alias("last_missing"),
        (F.col("_next.serial") - F.col("serial") - 1).alias("missing"),
        F.col("latest").alias("time_before"),
        F.col("_next.earliest").alias("time_after"),
    )


def shared_periods(records: DataFrame, slot: int = 3600) -> DataFrame:
    """Longest periods in which an account had sessions open from two or more addresses at
    once: ``account, shared_from, shared_to, addresses, sessions``.

    A session has the address of its earliest start and lasts until just before its end;
    those without an address, start or end are left out. Sessions are cut at every
    ``slot`` seconds, so that a busy account spreads over many tasks; only periods that
    reach a cut are put together again for the whole account."""
    time = F.col("audit_time")
    used = session_events(records, "USER_START", "USER_END").where(in_session() & F.col("account").isNotNull() & time.isNotNull())
    starts, ends = F.col("type") == "USER_START", F.col("type") == "USER_END"
    found = used.groupBy("node", "ses", "account").agg(
        F.min(F.when(starts, time)).alias("opened"), F.max(F.when(ends, time)).alias("closed"),
        F.min_by("addr", F.when(starts, F.struct("audit_time", "serial", "partition", "offset"))).alias("addr"),
    ).where("opened < closed and addr not in ('', '?')")
    slots = F.sequence(F.floor(F.unix_seconds("opened") / slot), F.floor((F.unix_micros("closed") - 1) / (slot * 1_000_000)))
    parts = found.select("*", F.explode(slots).alias("slot"))
    edge = F.timestamp_seconds(F.col("slot") * slot), F.timestamp_seconds((F.col("slot") + 1) * slot)
    parts = parts.withColumns({"opened": F.greatest("opened", edge[0]), "closed": F.least("closed", edge[1])})

    # Sessions of one address count once, so join them before counting what is open.
    one = joined_periods(parts, ["account", "slot", "addr"], "opened", "closed")
    steps = F.inline(F.array(F.struct(F.col("opened").alias("at"), F.lit(1).alias("step")), F.struct(F.col("closed").alias("at"), F.lit(-1).alias("step"))))
    steps = one.select("account", "slot", steps).groupBy("account", "slot", "at").agg(F.sum("step").alias("step"))
    order = Window.partitionBy("account", "slot").orderBy("at")
    shared = steps.select("account", "slot", "at", F.lead("at").over(order).alias("until"), F.sum("step").over(order).alias("open")).where("open >= 2")
    shared = joined_periods(shared, ["account", "slot"], "at", "until")

    inside = (F.col("at") > edge[0]) & (F.col("until") < edge[1])
    across = joined_periods(shared.where(~inside), ["account"], "at", "until")
    whole = shared.where(inside).select("account", "at", "until").unionByName(across)
    slots = F.sequence(F.floor(F.unix_seconds("at") / slot), F.floor((F.unix_micros("until") - 1) / (slot * 1_000_000)))
    meets = parts.join(whole.select("*", F.explode(slots).alias("slot")), ["account", "slot"]).where("opened < until and at < closed")
    return meets.groupBy("account", F.col("at").alias("shared_from"), F.col("until").alias("shared_to")).agg(
        F.count_distinct("addr").alias("addresses"), F.count_distinct(F.struct("node", "ses")).alias("sessions")
    )


def joined_periods(periods: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Periods of equal ``keys`` that overlap or touch, put together."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before >= F.col(start), 0).otherwise(1)
    numbered = periods.select(*keys, start, end, begins.alias("_begins")).withColumn("_period", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_period").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_period")


def login_risks(records: DataFrame) -> DataFrame:
    """How far each session start departs from its account's others: ``partition, offset,
    account, node, addr, hour, audit_time, logins, risk``.

    The risk adds up, over host, address and hour of the day, the negative log chance of
    the value among the account's other logins, with half a login added for each value
    and for one never seen. An account's only login has no others to differ from: risk 0."""
    traits = ["node", "addr", "hour"]
    starts = session_events(records, "USER_START").where("account is not null and audit_time is not null")
    starts = starts.select("partition", "offset", "account", *(F.coalesce(t, F.lit("?")).alias(t) for t in traits[:2]), F.hour("audit_time").alias("hour"), "audit_time")
    starts = starts.dropDuplicates(["partition", "offset"])
    habits = starts.groupBy("account", *traits).agg(F.count(F.lit(1)).alias("n"))
    risk = F.lit(0.0)
    scored = habits.drop("n")
    for trait in traits:
        counts = habits.groupBy("account", trait).agg(F.sum("n").alias("n"))
        totals = counts.groupBy("account").agg(F.sum("n").alias("logins"), F.count(F.lit(1)).alias("kinds"))
        chance = (F.col("n") - 0.5) / (F.col("logins") - 1 + 0.5 * (F.col("kinds") + 1))
        known = counts.join(totals, "account").select("account", trait, "logins", (-F.log(chance)).alias(f"{trait}_risk"))
        scored = scored.join(known if trait == "hour" else known.drop("logins"), ["account", trait])
        risk = risk + F.col(f"{trait}_risk")
    scored = scored.select("account", *traits, "logins", F.when(F.col("logins") > 1, risk).otherwise(0.0).alias("risk"))
    return starts.join(scored, ["account", *traits]).select("partition", "offset", "account", *traits, "audit_time", "logins", "risk")
