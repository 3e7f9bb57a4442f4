"""Writers deliver every shaped row once per key, from the executors.

The store clients here are made up for the tests: each writes what it
receives as JSON lines into a folder, one file per task, so the test can
read back exactly what a store would have received.
"""

import glob
import json
import os
import sys
import tempfile
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidemark.operators.routing import even_partitions
from tidemark.plans import records, routing, streams
from tidemark.sinks import stores
from tidemark.sinks.files import write_lines


class FileClient:
    """A stand-in store client that appends each call as one JSON line."""

    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        self.fh = open(os.path.join(folder, f"{uuid.uuid4().hex}.jsonl"), "w", encoding="utf-8")

    def hset(self, name, mapping):
        self.fh.write(json.dumps({"op": "hset", "name": name, "mapping": mapping}) + "\n")

    def bulk_index(self, index, docs):
        self.fh.write(json.dumps({"op": "bulk", "index": index, "docs": docs}) + "\n")

    def put(self, table, cells):
        self.fh.write(json.dumps({"op": "put", "table": table, "cells": [[c.hex() for c in cell] for cell in cells]}) + "\n")

    def deliver(self, chunk_id, rows):
        self.fh.write(json.dumps({"op": "chunk", "id": chunk_id, "rows": rows}, default=str) + "\n")

    def close(self):
        self.fh.close()


class Factory:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return FileClient(self.folder)


# Ship the stand-in clients to Spark's Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _calls(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh]
    return out


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-sink-", dir="/tmp")


def test_key_value_holds_last_url_per_user(spark, sf001, scratch):
    latest = records.latest_url_per_user(spark, sf001)
    stores.upsert_hash(latest, Factory(scratch), "clicks", "user_id", "url")
    state = {}
    for call in _calls(scratch):
        state.update(call["mapping"])
    want = {r["user_id"]: r["url"] for r in latest.collect()}
    assert state == want


def test_documents_are_indexed_once_per_view(spark, sf001, scratch):
    docs = records.click_document_index(spark, sf001)
    stores.bulk_index(docs, Factory(scratch))
    ids = [d[0] for call in _calls(scratch) for d in call["docs"]]
    assert len(ids) == len(set(ids)) == docs.count()
    for call in _calls(scratch)[:3]:
        for _, doc in call["docs"]:
            assert len(json.loads(doc)) == 1


def test_wide_column_cells_one_per_url(spark, sf001, scratch):
    cells = records.wide_column_cells(spark, sf001)
    stores.put_cells(cells, Factory(scratch), "test")
    qualifiers = [bytes.fromhex(c[2]).decode("utf-8") for call in _calls(scratch) for c in call["cells"]]
    urls = {r["url"] for r in spark.read.parquet(f"{sf001}/page_views.parquet").where("url IS NOT NULL").select("url").collect()}
    assert sorted(qualifiers) == sorted(urls)


def test_chunks_are_full_except_the_last(spark, sf001, scratch):
    chunked = streams.buffered_chunk_sink(spark, sf001)
    stores.deliver_chunks(chunked, Factory(scratch), ["seq"])
    chunks = {c["id"]: c["rows"] for c in _calls(scratch)}
    sizes = [len(chunks[i]) for i in sorted(chunks)]
    assert all(s == 10 for s in sizes[:-1]) and 1 <= sizes[-1] <= 10
    assert sum(sizes) == spark.read.parquet(f"{sf001}/page_views.parquet").count()


def test_file_sink_writes_every_line(spark, sf001, scratch):
    lines = records.click_file_sink(spark, sf001)
    write_lines(lines, f"{scratch}/out", max_bytes=100_000)
    longest = lines.agg(F.max(F.octet_length("line"))).head()[0] + 1
    sizes = [os.path.getsize(p) for p in glob.glob(f"{scratch}/out/*/*.txt")]
    assert max(sizes) < 100_000 + longest and sum(sizes) / len(sizes) > 50_000
    back = spark.read.text(f"{scratch}/out").select("value")
    assert back.count() == lines.count()
    assert back.exceptAll(lines.select(F.col("line").alias("value"))).count() == 0


def test_rebalanced_partitions_differ_by_at_most_one(spark, sf001):
    out = routing.rebalance_before_write(spark, sf001, 8)
    assert out.rdd.getNumPartitions() == 8
    sizes = [r["n"] for r in out.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert out.exceptAll(spark.read.parquet(f"{sf001}/page_views.parquet")).count() == 0


def test_even_partitions_are_read_from_column_files(spark):
    rows = spark.range(1000).select(F.col("id").alias("seq"), F.when(F.col("id") % 3 > 0, F.lit("a")).alias("user_id"))
    out = even_partitions(rows, 7, ["seq"])
    assert out.columns == ["seq", "user_id"] and out.exceptAll(rows).count() == 0
    assert out.where(F.spark_partition_id() != F.col("seq") % 7).count() == 0
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    few = even_partitions(rows.limit(2), 5, ["seq"])
    assert few.count() == 2 and few.rdd.getNumPartitions() == 5


def test_custom_partition_places_rows(spark, sf001):
    out = routing.custom_partition_write(spark, sf001, 2)
    wrong = out.where(F.spark_partition_id() != F.col("part")).count()
    assert wrong == 0


def test_side_outputs_have_their_own_schema(spark, sf001, scratch):
    from tidemark.operators.routing import write_routes

    routed = routing.route_side_outputs(spark, sf001)
    write_routes(routed, f"{scratch}/routes", schemas=routing.SIDE_OUTPUT_COLUMNS)
    side = spark.read.parquet(f"{scratch}/routes/route=side_a")
    main = spark.read.parquet(f"{scratch}/routes/route=main")
    assert side.columns == ["user_id", "url", "ts"]
    assert "seq" in main.columns
    assert side.count() + main.count() + spark.read.parquet(f"{scratch}/routes/route=side_b").count() == routed.count()
