"""Log files read in pieces keep their exact line numbers."""

import pytest

from tidemark.sources.text import line_pieces, number_lines, read_log_lines
from tidemark.streaming.sources import log_file_stream

LINES = ["", "u1, ./home, 5", "carriage\r", "é" * 400, "", "lone \r inside", *(f"line {i} " + "x" * (i % 90) for i in range(700)), "", ""]
FILES = {"c-1/a.log": "\n".join(LINES), "c-1/b.log": "\n".join(LINES) + "\n", "c.log": "\n", "d.log": "", "e.log": "no end"}


def numbered(text):
    lines = text.split("\n")
    return list(enumerate(lines[:-1] if not lines[-1] else lines, 1))


@pytest.fixture(params=[300, 4000, 10**8])
def logs(request, spark, tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    for name in names:
        spark.conf.set(name, str(request.param))
    yield str(tmp_path / "logs")
    for name in names:
        spark.conf.unset(name)


def test_lines_of_split_files_are_numbered(spark, logs):
    want = sorted((name, *line) for name, text in FILES.items() for line in numbered(text))
    pieces = line_pieces(spark.read, logs).where("file_name = 'c-1/a.log'").select("piece").distinct().count()
    assert (pieces > 1) == (int(spark.conf.get("spark.sql.files.maxPartitionBytes")) < 10_000)
    assert sorted(map(tuple, read_log_lines(spark, logs).collect())) == want
    found = []
    stream = log_file_stream(spark, logs).writeStream.foreachBatch(lambda batch, _: found.extend(map(tuple, number_lines(batch).collect())))
    stream.trigger(availableNow=True).option("checkpointLocation", logs + "-progress").start().awaitTermination()
    assert sorted(found) == want
