"""Lines of closed log files, collected once however the files are renamed.

Log rotation gives files new names and their old names to other files, so a file is known
by its host, time of modification and content. New files' lines go to an outbox, one folder
for each run that appears as a whole; the ids in it are also the record of what was
collected. Whatever reads the outbox as a stream then sends each line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.text import lines_of
from loom.streaming.batches import read_batches, write_batch_partition

OUTBOX_SCHEMA = "host string, file_id string, file_path string, file_mtime timestamp, line_no int, line string, batch_id bigint"


def collect_log_files(spark: SparkSession, log_dir: str, outbox: str, since, host: str | None = None) -> None:
    """Add the lines of all files below ``log_dir`` that were modified at or after ``since``
    and aren't in ``outbox`` yet.

    ``host`` names the machine they come from; without it, each file belongs to the host
    that its folder is named after. Files must be closed: one that has grown counts as new.
    Each is read whole, so that its lines can be numbered."""
    files = spark.read.option("recursiveFileLookup", True).text(log_dir, wholetext=True)
    path, time = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    files = files.where(time >= F.lit(since).cast("timestamp")).select("value", path.alias("file_path"), time.alias("file_mtime"))
    files = files.withColumn("host", F.lit(host) if host else F.element_at(F.split("file_path", "/"), -2))
    identity = F.concat_ws("\n", "host", F.unix_micros("file_mtime"), "value")

    known = read_batches(spark, outbox, OUTBOX_SCHEMA)
    last = known.agg(F.max("batch_id")).first()[0]
    new = files.withColumn("file_id", F.sha2(identity, 256)).join(known.select("file_id").distinct(), "file_id", "left_anti")
    lines = new.select("host", "file_id", "file_path", "file_mtime", F.posexplode(lines_of(F.col("value"))).alias("_i", "line"))
    lines = lines.withColumn("line_no", F.col("_i") + 1).drop("_i")
    write_batch_partition(lines, outbox, 0 if last is None else last + 1)


def read_outbox(spark: SparkSession, outbox: str, max_files: int | None = None) -> DataFrame:
    """The collected lines as a stream."""
    reader = spark.readStream.schema(OUTBOX_SCHEMA)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(outbox)
