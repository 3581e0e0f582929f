"""Forecast of a video's views on its next trending day."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.session import stored

FEATURES = ["days", "log_views", "growth", "day_number"]


def forecast_views(days: DataFrame, since: dt.date) -> DataFrame:
    """Predicted views of every day from ``since`` on that isn't its video's first:
    ``video_id, trending_date, predicted_views``. ``days`` holds the views of each video and
    trending day; days without positive views are neither learned nor predicted.

    A linear regression, fitted to the days before ``since``, gives the logarithm of the
    growth since the last day with known views, from the time passed, these views, the
    growth before them and the number of days the video has trended. A day is predicted from
    earlier days only. A video without earlier views gets the geometric mean of the days
    learned from; with nothing to learn from, views are taken to stay as they were."""
    days = stored(days.select("video_id", "trending_date", "views"), "video-days")
    in_order = Window.partitionBy("video_id").orderBy("trending_date")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    seen = F.when(F.col("views") > 0, F.struct(F.unix_date("trending_date").alias("day"), F.log("views").alias("log_views")))
    known = days.withColumn("last", F.last(seen, ignorenulls=True).over(before)).withColumn(
        "day_number", F.row_number().over(in_order)
    )
    passed = F.unix_date("trending_date") - F.col("last.day")
    grown = known.withColumn("grown", (F.log(F.greatest("views", F.lit(1))) - F.col("last.log_views")) / passed)
    rows = (
        grown.withColumn("growth", F.coalesce(F.last("grown", ignorenulls=True).over(before), F.lit(0.0)))
        .where((F.col("views") > 0) & (F.col("day_number") > 1))
        .select(
            "video_id", "trending_date", "growth", "day_number",
            F.coalesce(passed, F.lit(1)).alias("days"),
            F.col("last.log_views").alias("log_views"),
            (F.log("views") - F.col("last.log_views")).alias("gain"),
        )
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned = rows.where((F.col("trending_date") < F.lit(since)) & F.col("gain").isNotNull())
    asked = rows.where(F.col("trending_date") >= F.lit(since)).drop("gain")
    usual = days.where((F.col("trending_date") < F.lit(since)) & (F.col("views") > 0)).select(F.avg(F.log("views"))).scalar()
    started = F.col("log_views").isNotNull()
    asked = asked.withColumn("started", started).withColumn("log_views", F.coalesce("log_views", usual, F.lit(0.0)))
    if learned.isEmpty():
        predicted = asked.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="gain", regParam=1e-3).fit(assembler.transform(learned))
        predicted = model.transform(assembler.transform(asked))
    gain = F.when(F.col("started"), F.col("prediction")).otherwise(0.0)
    return predicted.select("video_id", "trending_date", F.exp(F.col("log_views") + gain).alias("predicted_views"))
