"""Write web pages as WARC archives and read archives back, damaged ones too.

The reader checks every record's lengths, end mark and digests. After a failed check it
searches for the next gzip member or version line that starts a valid record, goes on
from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Payloads under this size are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5_000
END = b"\r\n\r\n"
EMPTY_MEMBER = zlib.compress(b"", wbits=31)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
START = re.compile(rb"\x1f\x8b\x08|(?:^|(?<=\n))WARC/1\.[01]\r\n")

RECORD_SCHEMA = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("payload", pa.binary()), ("problem", pa.string()),
])


def revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload an earlier page has too: ``page_id``, ``digest`` and the
    smallest ``page_id`` with that payload as ``first_id``.

    Only ids and digests are grouped, so one payload shared by many pages costs a small
    row for each of them.
    """
    known = pages.filter(F.col("size") >= MIN_REVISIT_BYTES).select("page_id", "digest").distinct()
    first = known.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    return known.join(first.drop("n"), "digest").filter(~F.col("page_id").eqNullSafe(F.col("first_id")))


def closed_member(record: bytes) -> bytes:
    """``record`` as a gzip member without its last byte, which is zero.

    A member ends with the record's size, whose last byte is zero under 16 MB. Behind a larger
    record comes an empty member, which ends with zeros too."""
    member = zlib.compress(record, wbits=31)
    return (member + EMPTY_MEMBER if member[-1] else member)[:-1]


def write_archives(pages: DataFrame, path: str, compressed: bool = False) -> None:
    """Write one WARC/1.1 record for each row of ``page_id``, ``url``, ``html``, into files in
    the new folder ``path``: plain text, or if ``compressed`` a gzip member for each record.

    Of pages with equal payloads of 100 bytes or more, that with the smallest id is a
    ``response`` and the others are ``revisit`` records that refer to it; all other pages
    are responses. A null html is an empty payload; a null url or id leaves its header
    out. Repeated rows of one page are written alike. Spark's text writer puts the files
    into any file system the cluster knows, and retried tasks replace their own output.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    later = revisits(rows).select(F.col("page_id").alias("later_id"), F.col("digest").alias("later_digest"), "first_id")
    same = rows["page_id"].eqNullSafe(later["later_id"]) & (rows["digest"] == later["later_digest"])
    rows = rows.join(later, same, "left")
    again = F.col("first_id").isNotNull()

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def record_id(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))

    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"),
        F.lit("\r\n\r\n"), F.when(again, "").otherwise(F.col("html")),
    )
    rows = rows.withColumn("block", block)
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col("page_id"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        header("WARC-Refers-To", record_id(F.col("first_id"))),
        header("WARC-Profile", F.when(again, PROFILE)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("block", 256))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"),
    )
    end = END.decode()
    if compressed:
        # The text writer puts a line end behind each value: here, the member's last byte.
        record = F.udf(closed_member, "binary", useArrow=False)(F.concat(record, F.lit(end)).cast("binary")).cast("string")
        end = "\0"
    writer = rows.select(record.alias("value")).write.option("lineSep", end)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def headers(block: bytes) -> dict[str, str]:
    """Header lines after the first, with lower-case names."""
    pairs = (line.partition(b":") for line in block.split(b"\r\n")[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


#: Bytes of a gzip member that are unpacked at once.
BLOCK = 1 << 14


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """The plain record at ``start`` and the position after it; ValueError names the
    check that failed."""
    if not START.match(data, start) or data[start] == 0x1F:
        raise ValueError("no version line")
    top = data.find(END, start)
    if top < 0:
        raise ValueError("header without end")
    head = headers(data[start:top])
    if not head.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    stop = top + 4 + int(head["content-length"])
    block = data[top + 4 : stop]
    if data[stop : stop + 4] != END:
        raise ValueError("wrong length")
    digest = head.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest[7:] != hashlib.sha256(block).hexdigest():
        raise ValueError("wrong block digest")
    payload, size = block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END)
        length = headers(http).get("content-length", "")
        size = int(length) if length.isdecimal() else len(payload)
    kind, told = head.get("warc-type", ""), head.get("warc-payload-digest", "").removeprefix("sha256:")
    if kind != "revisit":
        found = hashlib.sha256(payload).hexdigest()
        if head.get("warc-payload-digest", "").startswith("sha256:") and told != found:
            raise ValueError("wrong payload digest")
        told, size = found, len(payload)
    row = {
        "record_type": kind, "record_id": head.get("warc-record-id"), "refers_to": head.get("warc-refers-to"),
        "target_uri": head.get("warc-target-uri"), "payload_digest": told, "payload_bytes": size, "payload": payload,
    }
    return row, stop + 4


def parse_member(data: bytes, start: int) -> tuple[dict, int]:
    """The record in the gzip member at ``start`` and the position after the member, and
    after an empty one behind it."""
    unzip, parts, at = zlib.decompressobj(31), [], start
    try:
        # In blocks: what lies behind the member is copied.
        while not unzip.eof and at < len(data):
            parts.append(unzip.decompress(data[at : at + BLOCK]))
            at = min(at + BLOCK, len(data))
    except zlib.error as e:
        raise ValueError("broken gzip member") from e
    if not unzip.eof:
        raise ValueError("gzip member without end")
    plain = b"".join(parts)
    row, stop = parse_record(plain, 0)
    if stop != len(plain):
        raise ValueError("more than a record in a gzip member")
    at -= len(unzip.unused_data)
    return row, at + len(EMPTY_MEMBER) * data.startswith(EMPTY_MEMBER, at)


def salvage(data: bytes) -> Iterator[dict]:
    """Records of one archive in order, and a row with ``problem`` for each gap."""
    at = gap = 0
    problem = ""
    while at < len(data):
        try:
            row, stop = (parse_member if data[at] == 0x1F else parse_record)(data, at)
        except ValueError as e:
            problem = problem or str(e)
            found = START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap < at:
            yield {"offset": gap, "length": at - gap, "problem": problem}
        yield row | {"offset": at, "length": stop - at}
        at = gap = stop
        problem = ""
    if gap < len(data):
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path`` (plain, or gzip with a member for each
    record), one row each, and one row with ``problem`` for each gap.

    ``payloads=False`` leaves the payloads out once they are checked. An empty file has
    no rows. A file is read whole by one task, so it must be under 2 GB.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for name, data in zip(files["path"], files["content"], strict=True):
                rows = []
                for row in salvage(data.as_py()):
                    rows.append(row | {"path": name.as_py()} | ({} if payloads else {"payload": None}))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, from_arrow_schema(RECORD_SCHEMA))
