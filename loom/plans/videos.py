"""Jobs over raw trending-video CSV export lines (``video_lines``) and the category
list (``video_categories``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators import videos as ops
from loom.operators.forecast import forecast_views
from loom.session import balanced, table_path, work_dir
from loom.sources.files import read_csv_records, read_numbered_lines, read_text_lines, write_report
from loom.sources.tables import KeyedTable

FORECAST_SINCE = dt.date(2026, 3, 16)
LINE_SCHEMA = "file_name string, line_no bigint, line string"
CATEGORY_SCHEMA = (
    "category_id string, snippet struct<channel_id: string, title: string, assignable: boolean>, etag string"
)


def read_video_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines, read with an explicit schema, never an inferred one."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return balanced(read_video_lines(spark, table_path(base_dir, "video_lines")))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.typed_records(_lines(spark, base_dir))


def read_video_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV export files under ``path`` as typed rows of their well-formed records."""
    return ops.typed_records(balanced(read_text_lines(spark, path)))


def video_csv_field_check(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Field count and status of every export line; lines that are neither records nor
    headers go to a quarantine table with their status."""
    checked = ops.check_fields(_lines(spark, base_dir)).select("file_name", "line_no", "fields", "status", "line")
    quarantine_dir = quarantine_dir or work_dir(spark, "video-quarantine")
    checked.where(~F.col("status").isin("ok", "header")).write.mode("errorifexists").parquet(quarantine_dir)
    return checked.drop("line")


def video_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every well-formed export record."""
    return _records(spark, base_dir)


def category_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most viewed, liked and disliked record of every category, in one pass."""
    return ops.category_leaders(_records(spark, base_dir))


def category_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories numbered in ascending text order."""
    return ops.category_order(_records(spark, base_dir))


def report_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four-line report block of every category."""
    return ops.report_blocks(category_leaders(spark, base_dir))


def category_report_from(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """The single-file category report from export lines at ``lines_path`` into the
    new directory ``out_dir``, read back as numbered lines."""
    return _report(spark, ops.typed_records(balanced(read_video_lines(spark, lines_path))), out_dir)


def category_report_from_files(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """The same report from a folder of CSV export files, whose records can span lines."""
    records = read_csv_records(spark, csv_path, ops.VIDEO_FIELDS)
    return _report(spark, ops.typed_fields(records, "fields"), out_dir)


def _report(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    write_report(ops.report_blocks(ops.category_leaders(records)), out_dir, "category_id")
    return read_numbered_lines(spark, out_dir)


def report_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report blocks in category text order written as one file, read back by line."""
    out_dir = out_dir or work_dir(spark, "category-report")
    write_report(report_blocks(spark, base_dir), out_dir, "category_id")
    return read_numbered_lines(spark, out_dir)


def category_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw export lines to the single-file category leaders report."""
    return category_report_from(spark, table_path(base_dir, "video_lines"), out_dir or work_dir(spark, "report"))


def category_leaders_titled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category leaders with the category title from the category list."""
    titles = spark.read.schema(CATEGORY_SCHEMA).parquet(table_path(base_dir, "video_categories")).select(
        "category_id", F.col("snippet.title").alias("title")
    )
    leaders = category_leaders(spark, base_dir)
    return leaders.join(titles, "category_id", "left").select(
        "category_id", "title", "views_video_id", "likes_video_id", "dislikes_video_id"
    )


def category_leaders_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most viewed video of every category and trending day."""
    return ops.daily_leaders(_records(spark, base_dir))


def video_category_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, distinct videos and views per category and trending day."""
    return ops.category_daily_totals(_records(spark, base_dir))


def video_trending_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: distinct trending days, first and last day, peak views, records."""
    return ops.trending_days(_records(spark, base_dir))


def video_daily_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, likes and dislikes each video gained since the previous day it trended."""
    return ops.daily_gains(_records(spark, base_dir))


def video_tag_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten tags for each video that it lacks, judged by the tags of the other videos."""
    return ops.tag_suggestions(_records(spark, base_dir))


def video_views_forecast(spark: SparkSession, base_dir: str, since: dt.date = FORECAST_SINCE) -> DataFrame:
    """Views predicted for every later trending day of a video from ``since`` on, by a model
    of the days before."""
    return forecast_views(ops.daily_stats(_records(spark, base_dir)), since)


def category_view_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of record views per category."""
    return ops.view_quantiles(_records(spark, base_dir))


LATEST_SCHEMA = (
    "video_id string, trending_date date, category_id string, title string, views bigint, likes bigint, "
    "dislikes bigint, comment_count bigint, file_name string, line_no bigint"
)


def latest_stats_table(path: str) -> KeyedTable:
    """The per-video latest-statistics table at ``path``."""
    return KeyedTable(path, ["video_id"], lambda rows, group: ops.latest_stats(rows, tuple(group)), LATEST_SCHEMA)


def video_latest_stats_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every export file into the per-video latest-statistics table, one merge per
    file, and return the table."""
    table = latest_stats_table(table_dir or work_dir(spark, "video-latest"))
    table.merge_by(_records(spark, base_dir), "file_name")
    return table.read(spark)


# Reference SQL (DuckDB, input tables as views by name) stating what the jobs above
# return; the test suite compares each job with its statement.

FIELDS_CTE = """
c AS (
    SELECT file_name, line_no, line,
        (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS open_quote,
        regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*")*)', 1) AS f
    FROM video_lines
),
s AS (
    SELECT file_name, line_no, CASE WHEN open_quote THEN NULL ELSE len(f) END AS fields,
        CASE WHEN line_no = 1 THEN 'header' WHEN open_quote THEN 'unclosed_quote'
             WHEN len(f) < 16 THEN 'short' WHEN len(f) > 16 THEN 'long' ELSE 'ok' END AS status,
        list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
            THEN replace(x[2:-2], '""', '"') ELSE x END) AS u
    FROM c
),
r AS (
    SELECT file_name, line_no,
        u[1] AS video_id,
        CASE WHEN regexp_full_match(u[2], '[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}')
             THEN TRY_CAST('20' || u[2][1:2] || '-' || u[2][7:8] || '-' || u[2][4:5] AS DATE) END AS trending_date,
        u[3] AS title, u[4] AS channel_title, u[5] AS category_id,
        CASE WHEN regexp_matches(u[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}T') THEN TRY_CAST(u[6] AS TIMESTAMPTZ) END
            AS publish_time,
        u[7] AS tags,
        CASE WHEN regexp_full_match(u[8], '-?[0-9]+') THEN TRY_CAST(u[8] AS BIGINT) END AS views,
        CASE WHEN regexp_full_match(u[9], '-?[0-9]+') THEN TRY_CAST(u[9] AS BIGINT) END AS likes,
        CASE WHEN regexp_full_match(u[10], '-?[0-9]+') THEN TRY_CAST(u[10] AS BIGINT) END AS dislikes,
        CASE WHEN regexp_full_match(u[11], '-?[0-9]+') THEN TRY_CAST(u[11] AS BIGINT) END AS comment_count,
        u[12] AS thumbnail_link,
        CASE u[13] WHEN 'True' THEN true WHEN 'False' THEN false END AS comments_disabled,
        CASE u[14] WHEN 'True' THEN true WHEN 'False' THEN false END AS ratings_disabled,
        CASE u[15] WHEN 'True' THEN true WHEN 'False' THEN false END AS video_error_or_removed,
        u[16] AS description
    FROM s WHERE status = 'ok'
),
ld AS (
    SELECT category_id,
        first(video_id ORDER BY views DESC, video_id, thumbnail_link) FILTER (WHERE views IS NOT NULL) AS views_video_id,
        first(thumbnail_link ORDER BY views DESC, video_id, thumbnail_link) FILTER (WHERE views IS NOT NULL) AS views_link,
        first(video_id ORDER BY likes DESC, video_id, thumbnail_link) FILTER (WHERE likes IS NOT NULL) AS likes_video_id,
        first(thumbnail_link ORDER BY likes DESC, video_id, thumbnail_link) FILTER (WHERE likes IS NOT NULL) AS likes_link,
        first(video_id ORDER BY dislikes DESC, video_id, thumbnail_link) FILTER (WHERE dislikes IS NOT NULL)
            AS dislikes_video_id,
        first(thumbnail_link ORDER BY dislikes DESC, video_id, thumbnail_link) FILTER (WHERE dislikes IS NOT NULL)
            AS dislikes_link
    FROM r GROUP BY category_id
),
bl AS (
    SELECT category_id, [
        'category_id: ' || category_id || chr(9),
        'most views: ' || coalesce(views_video_id || ',' || views_link, ''),
        'most likes: ' || coalesce(likes_video_id || ',' || likes_link, ''),
        'most dislikes: ' || coalesce(dislikes_video_id || ',' || dislikes_link, '')] AS lines
    FROM ld
)"""

VIDEO_CSV_FIELD_CHECK_SQL = f"WITH {FIELDS_CTE}\nSELECT file_name, line_no, fields::INTEGER AS fields, status FROM s"

VIDEO_CSV_SCAN_SQL = f"WITH {FIELDS_CTE}\nSELECT * FROM r"

CATEGORY_LEADERS_SQL = f"WITH {FIELDS_CTE}\nSELECT * FROM ld"

CATEGORY_ORDER_SQL = f"""WITH {FIELDS_CTE}
SELECT category_id, (row_number() OVER (ORDER BY category_id))::INTEGER AS position
FROM (SELECT DISTINCT category_id FROM r)"""

REPORT_BLOCKS_SQL = f"WITH {FIELDS_CTE}\nSELECT category_id, array_to_string(lines, chr(10)) AS block FROM bl"

REPORT_LINES_SQL = f"""WITH {FIELDS_CTE},
u AS (SELECT category_id, unnest(lines) AS line, unnest(range(4)) AS i FROM bl)
SELECT (row_number() OVER (ORDER BY category_id, i))::INTEGER AS line_no, line FROM u"""

CATEGORY_LEADERS_TITLED_SQL = f"""WITH {FIELDS_CTE}
SELECT ld.category_id, vc.snippet.title AS title, views_video_id, likes_video_id, dislikes_video_id
FROM ld LEFT JOIN video_categories vc ON vc.category_id = ld.category_id"""

CATEGORY_LEADERS_DAILY_SQL = f"""WITH {FIELDS_CTE}
SELECT trending_date, category_id, first(video_id ORDER BY views DESC, video_id) AS video_id, max(views) AS views
FROM r WHERE trending_date IS NOT NULL AND views IS NOT NULL GROUP BY ALL"""

VIDEO_CATEGORY_DAILY_TOTALS_SQL = f"""WITH {FIELDS_CTE},
v AS (
    SELECT category_id, trending_date, video_id, count(*) AS n, max(views) AS mv
    FROM r WHERE trending_date IS NOT NULL GROUP BY ALL
)
SELECT category_id, trending_date, sum(n)::BIGINT AS records, count(*) AS videos, sum(mv)::BIGINT AS views
FROM v GROUP BY ALL"""

VIDEO_TRENDING_DAYS_SQL = f"""WITH {FIELDS_CTE}
SELECT video_id, count(DISTINCT trending_date) AS days, min(trending_date) AS first_day, max(trending_date) AS last_day,
    max(views) AS max_views, count(*) AS records
FROM r WHERE trending_date IS NOT NULL GROUP BY video_id"""

VIDEO_DAILY_GAINS_SQL = f"""WITH {FIELDS_CTE},
d AS (
    SELECT video_id, trending_date, max(views) AS views, max(likes) AS likes, max(dislikes) AS dislikes
    FROM r WHERE trending_date IS NOT NULL GROUP BY ALL
)
SELECT video_id, trending_date, views, lag(trending_date) OVER w AS previous_date, views - lag(views) OVER w AS views_gain,
    likes - lag(likes) OVER w AS likes_gain, dislikes - lag(dislikes) OVER w AS dislikes_gain
FROM d WINDOW w AS (PARTITION BY video_id ORDER BY trending_date)"""

VIDEO_LATEST_STATS_UPSERT_SQL = f"""WITH {FIELDS_CTE},
k AS (
    SELECT *, row_number() OVER (PARTITION BY video_id
        ORDER BY trending_date DESC, views DESC NULLS LAST, file_name, line_no) AS rn
    FROM r WHERE trending_date IS NOT NULL
)
SELECT video_id, trending_date, category_id, title, views, likes, dislikes, comment_count, file_name, line_no
FROM k WHERE rn = 1"""

VIDEO_TAG_SUGGESTIONS_SQL = f"""WITH {FIELDS_CTE},
piece AS (SELECT video_id, unnest(string_split(tags, '|')) AS tag FROM r),
tag AS (
    SELECT DISTINCT video_id, tag FROM (SELECT video_id, regexp_replace(regexp_replace(tag, '^"', ''), '"$', '') AS tag FROM piece)
    WHERE tag NOT IN ('', '[none]')
),
overlap AS (
    SELECT a.video_id, b.video_id AS other, count(*) AS n FROM tag a JOIN tag b ON a.tag = b.tag AND a.video_id <> b.video_id GROUP BY ALL
),
often AS (SELECT tag, count(*) AS videos FROM tag GROUP BY tag),
score AS (
    SELECT o.video_id, t.tag, sum(n) / any_value(videos) AS score
    FROM overlap o JOIN tag t ON t.video_id = o.other JOIN often USING (tag)
    WHERE NOT EXISTS (FROM tag h WHERE h.video_id = o.video_id AND h.tag = t.tag) GROUP BY ALL
)
SELECT video_id, tag, score, row_number() OVER (PARTITION BY video_id ORDER BY score DESC, tag)::INTEGER AS rank
FROM score QUALIFY rank <= 10"""
