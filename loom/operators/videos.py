"""Trending-video CSV lines (``file_name, line_no, line``): field checks, typed records,
per-category leaders and the category report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.csv import (
    field_count,
    has_open_quote,
    iso_instant,
    split_fields,
    to_bigint,
    to_flag,
    unquote,
    yy_dd_mm_date,
)
from loom.session import stored

# The 16 fields of a trending-video export, in header order.
VIDEO_FIELDS = (
    "video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "tags",
    "views", "likes", "dislikes", "comment_count", "thumbnail_link", "comments_disabled",
    "ratings_disabled", "video_error_or_removed", "description",
)
COUNTERS = ("views", "likes", "dislikes", "comment_count")
FLAGS = ("comments_disabled", "ratings_disabled", "video_error_or_removed")
METRICS = ("views", "likes", "dislikes")


def check_fields(lines: DataFrame, expected: int = len(VIDEO_FIELDS)) -> DataFrame:
    """Field count and status of every line: ``header`` (line 1 of a file),
    ``unclosed_quote``, ``short``, ``long`` or ``ok``."""
    open_quote = has_open_quote(F.col("line"))
    n = F.col("fields")
    status = (
        F.when(F.col("line_no") == 1, "header")
        .when(open_quote, "unclosed_quote")
        .when(n != expected, F.when(n < expected, "short").otherwise("long"))
        .otherwise("ok")
    )
    return lines.withColumn("fields", F.when(~open_quote, field_count(F.col("line")))).withColumn("status", status)


def typed_records(lines: DataFrame) -> DataFrame:
    """Well-formed records (not a header, quotes closed, exactly 16 fields) as typed
    rows in header order, with ``file_name`` and ``line_no``.

    Fields are split and unquoted once into an array; the typed columns index it."""
    ok = check_fields(lines).where(F.col("status") == "ok")
    fields = F.transform(split_fields(F.col("line")), unquote)
    return typed_fields(ok.select("file_name", "line_no", fields.alias("_u")), "_u")


def typed_fields(records: DataFrame, fields: str) -> DataFrame:
    """The array column ``fields`` of a record's texts as typed columns in header order,
    beside the other columns."""
    cols = []
    for i, name in enumerate(VIDEO_FIELDS):
        v = F.get(F.col(fields), i)
        if name in COUNTERS:
            v = to_bigint(v)
        elif name in FLAGS:
            v = to_flag(v)
        elif name == "trending_date":
            v = yy_dd_mm_date(v)
        elif name == "publish_time":
            v = iso_instant(v)
        cols.append(v.alias(name))
    return records.select(*[c for c in records.columns if c != fields], *cols)


def _leader(metric: str):
    """Winner of one metric: largest value, ties to the smallest video_id and then
    link; rows with a null value do not compete. ``bitwise_not`` reverses the order of
    a bigint without overflow, so one ``min_by`` covers all three sort keys."""
    order = F.when(
        F.col(metric).isNotNull(), F.struct(F.bitwise_not(F.col(metric)), F.col("video_id"), F.col("thumbnail_link"))
    )
    return F.min_by(F.struct("video_id", "thumbnail_link"), order).alias(metric)


def category_leaders(records: DataFrame) -> DataFrame:
    """Per category, in one aggregation: the most viewed, liked and disliked record.

    ``min_by`` combines partially per task, so a category holding a large share of the
    records costs one row per task in the shuffle."""
    agg = records.groupBy("category_id").agg(*[_leader(m) for m in METRICS])
    out = [F.col("category_id")]
    for m in METRICS:
        out += [F.col(f"{m}.video_id").alias(f"{m}_video_id"), F.col(f"{m}.thumbnail_link").alias(f"{m}_link")]
    return agg.select(*out)


def category_order(categories: DataFrame) -> DataFrame:
    """Position of every distinct category in ascending binary text order (10 before 2).

    Ranked after de-duplication, so the ordering window sees one row per category."""
    distinct = categories.select("category_id").distinct()
    return distinct.select("category_id", F.row_number().over(Window.orderBy("category_id")).cast("int").alias("position"))


def _winner_line(label: str, metric: str):
    pair = F.concat(F.col(f"{metric}_video_id"), F.lit(","), F.col(f"{metric}_link"))
    return F.concat(F.lit(f"most {label}: "), F.coalesce(pair, F.lit("")))


def report_blocks(leaders: DataFrame) -> DataFrame:
    """The four-line text block of every category (no final newline)."""
    block = F.concat_ws(
        "\n",
        F.concat(F.lit("category_id: "), F.col("category_id"), F.lit("\t")),
        _winner_line("views", "views"),
        _winner_line("likes", "likes"),
        _winner_line("dislikes", "dislikes"),
    )
    return leaders.select("category_id", block.alias("block"))


def daily_leaders(records: DataFrame) -> DataFrame:
    """Per trending day and category, the most viewed record, ties to the smallest video_id."""
    valid = records.where(F.col("trending_date").isNotNull() & F.col("views").isNotNull())
    best = F.min_by(F.struct("video_id", "views"), F.struct(F.bitwise_not(F.col("views")), F.col("video_id")))
    return (
        valid.groupBy("trending_date", "category_id")
        .agg(best.alias("b"))
        .select("trending_date", "category_id", F.col("b.video_id").alias("video_id"), F.col("b.views").alias("views"))
    )


def category_daily_totals(records: DataFrame) -> DataFrame:
    """Per category and trending day: records, distinct videos, and total views where
    each video counts once with its largest views of the day (a record exported twice
    is not counted twice in the views)."""
    per_video = (
        records.where(F.col("trending_date").isNotNull())
        .groupBy("category_id", "trending_date", "video_id")
        .agg(F.count(F.lit(1)).alias("_records"), F.max("views").alias("_views"))
    )
    return per_video.groupBy("category_id", "trending_date").agg(
        F.sum("_records").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("videos"),
        F.sum("_views").cast("bigint").alias("views"),
    )


def trending_days(records: DataFrame) -> DataFrame:
    """Per video: distinct trending days, first and last day, peak views, records."""
    valid = records.where(F.col("trending_date").isNotNull())
    return valid.groupBy("video_id").agg(
        F.count_distinct("trending_date").alias("days"),
        F.min("trending_date").alias("first_day"),
        F.max("trending_date").alias("last_day"),
        F.max("views").alias("max_views"),
        F.count(F.lit(1)).alias("records"),
    )


def daily_stats(records: DataFrame) -> DataFrame:
    """A video's largest views, likes and dislikes of every trending day, each on its own;
    records exported twice change nothing."""
    return (
        records.where(F.col("trending_date").isNotNull())
        .groupBy("video_id", "trending_date")
        .agg(*[F.max(m).alias(m) for m in METRICS])
    )


def daily_gains(records: DataFrame) -> DataFrame:
    """What each video gained since the previous day it trended; days may lie between, and
    a gain can be negative. Null where either day lacks the number or there is no such day."""
    in_order = Window.partitionBy("video_id").orderBy("trending_date")
    gains = [(F.col(m) - F.lag(m).over(in_order)).alias(f"{m}_gain") for m in METRICS]
    return daily_stats(records).select(
        "video_id", "trending_date", "views", F.lag("trending_date").over(in_order).alias("previous_date"), *gains
    )


def view_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: records with views, and approximate median and 90th percentile."""
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    return (
        records.where(F.col("views").isNotNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
        .select("category_id", "records", F.col("_q")[0].alias("p50_views"), F.col("_q")[1].alias("p90_views"))
    )


LATEST_COLUMNS = (
    "trending_date", "category_id", "title", "views", "likes", "dislikes", "comment_count", "file_name", "line_no",
)


def latest_stats(records: DataFrame, group: tuple = ("video_id",)) -> DataFrame:
    """One row per video: the record of its latest trending day; ties by the largest
    views (null lowest), then the smallest file_name and line_no.

    Expressed as one ``min_by`` over an order key whose parts all ascend, so merging in
    any order, or merging the same rows twice, gives the same row. ``group`` may add
    columns (such as a merge label) to fold each part separately."""
    order = F.struct(
        F.bitwise_not(F.unix_date("trending_date").cast("bigint")),
        F.col("views").isNull(),
        F.bitwise_not(F.coalesce(F.col("views"), F.lit(0))),
        F.col("file_name"),
        F.col("line_no"),
    )
    return (
        records.where(F.col("trending_date").isNotNull())
        .groupBy(*group)
        .agg(F.min_by(F.struct(*LATEST_COLUMNS), order).alias("r"))
        .select(*group, *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS])
    )


def tag_suggestions(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags that suit each video best among those it lacks: ``video_id, tag,
    score, rank``.

    A tag's score is the mean number of tags that the videos having it share with this
    video. It comes from how many videos have both of two tags, counted once for all."""
    piece = F.explode(F.split("tags", r"\|"))
    tag = F.regexp_replace(F.regexp_replace("tag", r'^"', ""), r'"\z', "")
    tags = records.select("video_id", piece.alias("tag")).select("video_id", tag.alias("tag")).where("tag not in ('', '[none]')").distinct()
    tags = stored(tags, "video-tags")
    # Videos and tags get numbers, which are compared far faster than texts. Those of tags
    # follow the order of the tags; a null video has none.
    videos = tags.select("video_id").where("video_id is not null").distinct()
    videos = stored(videos.withColumn("video", F.monotonically_increasing_id()), "tagged-videos")
    often = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("videos")).orderBy("tag")
    often = stored(often.withColumn("number", F.monotonically_increasing_id()), "tag-numbers")
    numbered = stored(tags.join(videos, "video_id", "left").join(often, "tag").select("video", "number"), "numbered-tags")
    own = numbered.withColumnRenamed("number", "own")
    both = own.join(numbered, "video").groupBy("own", "number").agg(F.count(F.lit(1)).alias("n"))
    both = stored(both.join(often.drop("tag"), "number"), "tag-pairs")
    # Dealt by video first: where the pairs of tags are few enough to broadcast, all that
    # follows for a video then stays in one task.
    dealt = own.repartition(int(tags.sparkSession.conf.get("spark.sql.shuffle.partitions")), "video")
    shared = dealt.join(both, "own").groupBy("video", "number").agg(
        F.sum("n").alias("shared"), F.max("videos").alias("videos"), F.max(F.col("own") == F.col("number")).alias("has")
    )
    scored = shared.where("not has").select("video", "number", (F.col("shared") / F.col("videos")).alias("score"))
    order = Window.partitionBy("video").orderBy(F.desc("score"), "number")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = best.join(often.drop("videos"), "number").join(videos, "video", "left")
    return named.select("video_id", "tag", "score", "rank")
