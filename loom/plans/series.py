"""Jobs over headerless tab-separated yearly reading lines (``series_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loom.operators import series as ops
from loom.session import table_path
from loom.sources.files import read_text_lines

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def read_series_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw tab-separated lines, read with an explicit schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_series_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated text files parsed into years and readings."""
    return ops.parse_yearly(read_text_lines(spark, path))


def yearly_series_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-empty line as a year and its readings, marked well-formed or not."""
    return ops.parse_yearly(read_series_lines(spark, table_path(base_dir, "series_lines")))


def yearly_monthly_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed lines as one row per year and month."""
    return ops.monthly_readings(yearly_series_scan(spark, base_dir))


# Reference SQL (DuckDB, input tables as views by name) stating what the jobs above
# return; the test suite compares each job with its statement.

SERIES_CTE = """
f AS (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM series_lines WHERE line <> ''),
p AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS year,
        list_transform(f[2:], lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS INTEGER) END)
            AS readings,
        len(f)::INTEGER AS fields
    FROM f
),
q AS (
    SELECT *, fields = 14 AND year IS NOT NULL AND len(list_filter(readings, lambda x: x IS NULL)) = 0 AS well_formed
    FROM p
)"""

YEARLY_SERIES_SCAN_SQL = f"WITH {SERIES_CTE}\nSELECT * FROM q"

YEARLY_MONTHLY_READINGS_SQL = f"""WITH {SERIES_CTE},
m AS (SELECT file_name, line_no, year, unnest(readings[1:12]) AS reading, unnest(range(1, 13)) AS month FROM q
      WHERE well_formed)
SELECT file_name, line_no, year, month::INTEGER AS month, reading FROM m"""
