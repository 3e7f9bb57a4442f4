"""Separate stream outputs and the SQL of the relational sink."""

import pytest
from pyspark.sql import functions as F

from tidemark.sinks.jdbc import move_statements
from tidemark.streaming.jobs import write_outputs
from tidemark.streaming.sources import table_stream


def test_outputs_land_apart_and_restarts_repeat_nothing(spark, tmp_path):
    landing = str(tmp_path / "landing")
    late = F.col("status") == "timeout"
    for first in (0, 10):  # the second pass restarts the query after new rows have landed
        rows = spark.createDataFrame([(first, "paid"), (first + 1, "timeout"), (first + 2, "paid")], "id long, status string")
        rows.write.mode("append").parquet(landing)
        stream = table_stream(spark, landing, rows.schema)
        write_outputs(stream, {"timeouts": late, "reports": ~late}, str(tmp_path / "out"), str(tmp_path / "progress"), available_now=True).awaitTermination()
    ids = lambda name: sorted(r.id for r in spark.read.parquet(str(tmp_path / "out" / name)).collect())
    assert ids("timeouts") == [1, 11] and ids("reports") == [0, 2, 10, 12]


@pytest.mark.parametrize(("url", "quoted"), [("jdbc:mysql://db/x", "`user`, `url`"), ("jdbc:postgresql://db/x", '"user", "url"'), ("jdbc:derby:x", '"user", "url"')])
def test_column_names_are_quoted_for_each_database(spark, url, quoted):
    ledger, move = move_statements(spark, url, "clicks", ["user", "url"], "clicks_staging_7", "clicks_batches", 7)
    assert move == f"INSERT INTO clicks ({quoted}) SELECT {quoted} FROM clicks_staging_7"
    assert ledger == "INSERT INTO clicks_batches (batch_id) VALUES (7)"
