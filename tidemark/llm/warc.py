"""Web archives (WARC 1.1): write pages with revisit records, read back verified records.

Writing: pages with equal payloads share one ``response`` record, that of the largest
page id; the others become ``revisit`` records that refer to it. Records are text rows
of Spark's own writer, separated by the blank lines that the format asks for.

Reading: every ``WARC/1.1`` line begins a candidate record, also one inside a page that
quotes an archive. Tasks emit for each candidate the offset at which its declared length
says that the next record begins. From the start of each file, pointer jumping follows
these offsets, twice as far in every round, and marks what it reaches; all other
candidates are payload and are joined to the record around them. Files may be
compressed or split among tasks.

Null payloads count as empty, null urls as an empty target. Pages without id never serve
as the response that others refer to, unless no page with that payload has one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import free_shuffles, stored

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
PAGE_ID = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload as archives write it: 32 upper-case base-32 signs."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html)."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("html"), base32_sha1(payload.cast("binary")).alias("digest"))
    first = rows.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(first, "digest", "left")
    size = F.octet_length("html")
    revisit = F.coalesce((F.col("page_id").isNull() | (F.col("page_id") < F.col("first"))) & F.col("first").isNotNull() & (size >= min_revisit_bytes), F.lit(False))
    text = lambda *parts: F.concat(*(p if isinstance(p, Column) else F.lit(p) for p in parts))
    http = text("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", size.cast("string"), END)
    block = text(http, F.when(revisit, "").otherwise(F.col("html")))
    refers = F.when(revisit, text("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n", f"WARC-Refers-To: <{PAGE_ID}", F.col("first").cast("string"), ">\r\n")).otherwise("")
    record = text(
        *(MAGIC, "WARC-Type: ", F.when(revisit, "revisit").otherwise("response"), f"\r\nWARC-Record-ID: <{PAGE_ID}", F.coalesce(F.col("page_id").cast("string"), F.lit("")), ">\r\n"),
        *("WARC-Date: ", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "\r\nWARC-Target-URI: ", F.regexp_replace("url", "[\\x00-\\x20\\x7F]", "%20"), "\r\n", refers),
        *("WARC-Payload-Digest: sha1:", F.col("digest"), "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ", F.octet_length(block).cast("string"), END, block),
    )
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)
    free_shuffles(pages.sparkSession)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What follows each magic line of a block: its place there and the length its header declares for the whole record."""
    now, at = None, 0
    for batch in batches:
        places, sizes, spans = [], [], []
        for file, block, value in zip(batch["file"], batch["block"], batch["value"], strict=True):
            if now != (key := (file.as_py(), block.as_py())):
                now, at = key, 0
            data = value.as_py()
            head = data.find(END.encode())
            declared = re.search(rb"(?:^|\n)content-length:[ \t]*([0-9]{1,18})[ \t]*\r", data[: head + 1], re.I) if head >= 0 else None
            places.append(at)
            sizes.append(len(data) + len(MAGIC))
            spans.append(len(MAGIC) + head + len(END) + int(declared[1]) + len(END) if declared else None)
            at += sizes[-1]
        columns = [batch["file"], batch["block"], pa.array(places, pa.int64()), pa.array(sizes, pa.int64()), pa.array(spans, pa.int64()), batch["value"]]
        yield pa.record_batch(columns, ["file", "block", "place", "size", "span", "value"])


def reached(edges: DataFrame) -> DataFrame:
    """The (file, start) of all records on the chain from offset 0 of each file, over edges (file, start, next)."""
    table = stored(edges.select("file", "start", "next", (F.col("start") == 0).alias("on")), "warc-jumps")
    while table.where("on and next is not null").limit(1).count():
        ahead = table.select("file", F.col("start").alias("next"), F.col("next").alias("far"))
        marked = table.where("on and next is not null").select("file", F.col("next").alias("start"), F.lit(True).alias("now")).distinct()
        table = table.join(ahead, ["file", "next"], "left").join(marked, ["file", "start"], "left")
        table = stored(table.select("file", "start", F.col("far").alias("next"), (F.col("on") | F.coalesce("now", F.lit(False))).alias("on")), "warc-jumps")
    return table.where("on").select("file", "start")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder: file, start, header (text) and block (binary)."""
    lines = spark.read.option("lineSep", MAGIC).text(folder)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))
    lines = lines.mapInArrow(_candidates, "file string, block long, place long, size long, span long, value binary")
    found = stored(lines.drop("value"), "warc-candidates")

    blocks = found.groupBy("file", "block").agg(F.sum("size").alias("size"))
    # The part before the first magic line of a file is empty, but counted with a magic line of its own.
    before = F.sum("size").over(Window.partitionBy("file").orderBy("block")) - F.col("size") - len(MAGIC)
    blocks = blocks.select("file", "block", before.alias("before"))
    placed = found.join(blocks, ["file", "block"]).withColumn("start", F.col("before") + F.col("place")).where("start >= 0")
    placed = stored(placed.select("file", "block", "place", "start", (F.col("start") + F.col("span")).alias("next")), "warc-starts")
    real = reached(placed.where("next is not null")).withColumn("record", F.col("start"))

    order = Window.partitionBy("file").orderBy("start")
    record = F.last("record", ignorenulls=True).over(order)
    parts = placed.join(real, ["file", "start"], "left").select("file", "block", "place", "start", record.alias("record"))
    parts = parts.withColumn("n", F.count("*").over(Window.partitionBy("file", "record"))).where("record is not null")
    pieces = stored(lines.select("file", "block", "place", "value").join(parts, ["file", "block", "place"]), "warc-pieces")
    alone = pieces.where("n = 1").select("file", "record", "value")
    split = F.sort_array(F.collect_list(F.struct("start", "value")))
    several = pieces.where("n > 1").groupBy("file", "record").agg(split.alias("x"))
    magic = F.lit(MAGIC.encode())
    rejoined = F.aggregate("x", F.lit(b""), lambda a, p: F.when(F.length(a) == 0, p["value"]).otherwise(F.concat(a, magic, p["value"])))
    whole = alone.union(several.select("file", "record", rejoined))
    head = F.instr(F.col("value").cast("string"), END)
    length = F.regexp_extract("header", "(?i)(?:^|\\n)content-length:[ \\t]*([0-9]+)", 1).cast("int")
    whole = whole.select("file", F.col("record").alias("start"), F.substring_index(F.col("value").cast("string"), END, 1).alias("header"), "value")
    return whole.select("file", "start", "header", F.substring(F.col("value"), F.octet_length("header") + 1 + len(END), length).alias("block"))


def field(name: str, header: str = "header") -> Column:
    """A named field of a record header; null if it has none."""
    return F.nullif(F.regexp_extract(header, f"(?i)(?:^|\\n){name}:[ \\t]*([^\\r\\n]*)", 1), F.lit(""))


def page_records(records: DataFrame) -> DataFrame:
    """Page fields of response and revisit records: page_id, payload_bytes, payload_digest, record_type, refers_to, url and html.

    For a revisit, length and digest are those of the payload it refers to, and html is
    null. The digest of a response is computed from what was read.
    """
    page = lambda name: F.regexp_extract(F.coalesce(field(name), F.lit("")), f"{PAGE_ID}([0-9-]+)", 1)
    number = lambda text: F.nullif(text, F.lit("")).cast("long")
    http = F.substring_index(F.col("block").cast("string"), END, 1)
    rows = records.select("header", http.alias("http"), "block", field("WARC-Type").alias("record_type")).where(F.col("record_type").isin("response", "revisit"))
    payload = F.expr(f"substring(block, octet_length(http) + {1 + len(END)})")
    response = F.col("record_type") == "response"
    return rows.select(
        number(page("WARC-Record-ID")).alias("page_id"),
        F.when(response, F.octet_length(payload)).otherwise(field("Content-Length", "http").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, base32_sha1(payload)).otherwise(F.substring_index(field("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        "record_type",
        number(page("WARC-Refers-To")).alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
        F.when(response, payload.cast("string")).alias("html"),
    )
