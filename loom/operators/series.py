"""Headerless tab-separated yearly readings: a year, then readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.functions.csv import to_int

FIELDS_PER_LINE = 14


def parse_yearly(lines: DataFrame) -> DataFrame:
    """Non-empty lines (``file_name, line_no, line``) as ``year, readings, fields,
    well_formed``. A reading is null unless all decimal digits ('00' is 0)."""
    fields = F.split(F.col("line"), "\t", -1)
    return (
        lines.where(F.col("line") != "")
        .withColumn("_f", fields)
        .select(
            "file_name",
            "line_no",
            to_int(F.get(F.col("_f"), 0)).alias("year"),
            F.transform(F.slice(F.col("_f"), 2, F.greatest(F.size("_f") - 1, F.lit(0))), to_int).alias("readings"),
            F.size("_f").cast("int").alias("fields"),
        )
        .withColumn(
            "well_formed",
            (F.col("fields") == FIELDS_PER_LINE)
            & F.col("year").isNotNull()
            & F.forall("readings", lambda r: r.isNotNull()),
        )
    )


def monthly_readings(parsed: DataFrame) -> DataFrame:
    """Well-formed lines exploded into one row per month 1 to 12 (the 13th value is not
    a month and is left out)."""
    return (
        parsed.where(F.col("well_formed"))
        .select("file_name", "line_no", "year", F.posexplode(F.slice("readings", 1, 12)).alias("_i", "reading"))
        .select("file_name", "line_no", "year", (F.col("_i") + 1).cast("int").alias("month"), "reading")
    )
