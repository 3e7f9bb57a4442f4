"""Best-fit packing of token sequences into as few fixed-size sequences as possible.

Documents longer than the capacity are cut into full pieces, the first of which may
be shorter. Packing is bulk-synchronous: pieces are ordered by length, longest first,
and all pieces of one length are placed in one step. They sweep over the open gaps
from the smallest that holds them upward; their rank within the length says which
piece takes which gap, so no two want the same one; then the gaps are updated and the
next length follows.

Pieces of equal length are interchangeable, and so are gaps of equal size. The steps
therefore work on counts, at most one per length, and yield runs: "pieces of length L
with ranks a to b go to the sequences from s on, at offset o". The number of runs
depends on the capacity alone, never on the data.

The pieces are written to files in which they lie sorted by length, so the row number
of a piece in its file and the counts of the files before it tell its rank. Executors
look up its run where they read it: the ids move to another task only once, when the
pieces of a sequence are joined.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

CAPACITY = 1024


def cut(ids: Column, capacity: int = CAPACITY) -> Column:
    """Cut packed 32-bit ids into an array of (piece, start, length, ids); only the first piece may be short."""
    n = F.octet_length(ids) / 4
    count = F.ceil(n / capacity).cast("int")
    first = (n - (count - 1) * capacity).cast("long")
    piece = lambda i, start, length: F.struct(i.alias("piece"), start.alias("start"), length.alias("length"), F.substring(ids, (4 * start + 1).cast("int"), (4 * length).cast("int")).alias("ids"))
    rest = lambda i: piece(i, first + (i - 1).cast("long") * capacity, F.lit(capacity).cast("long"))
    head = F.array(piece(F.lit(0), F.lit(0).cast("long"), first))
    return F.when(count > 1, F.concat(head, F.transform(F.sequence(F.lit(1), F.greatest(count - 1, F.lit(1))), rest))).when(count == 1, head)


def plan_runs(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, last rank, first sequence, offset) that place all pieces by best fit.

    ``counts`` holds the number of pieces of each length from 1 to ``capacity``.
    """
    runs, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> runs of sequences (first, count)
    sizes: list[int] = []  # of open gaps, ascending

    def add(size: int, first: int, count: int) -> None:
        if size and count:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def fill(size: int, first: int, count: int, each: int) -> None:
            """Put ``each`` pieces into every one of ``count`` sequences."""
            nonlocal rank, left
            for k in range(each if count else 0):
                runs.append((length, rank, rank + count - 1, first, capacity - size + k * length))
                rank, left = rank + count, left - count
            add(size - each * length, first, count)

        at = bisect_left(sizes, length)
        for size in sizes[at:]:
            each = size // length
            while gaps[size] and left:
                first, count = gaps[size].pop()
                full = min(count, left // each)
                part = left - full * each if full < count else 0
                used = full + (part > 0)
                fill(size, first, full, each)
                if part:
                    fill(size, first + full, 1, part)
                add_back = count - used
                if add_back:
                    gaps[size].append((first + used, add_back))
            if not left:
                break
        sizes = [s for s in sizes if gaps[s]]
        if left:
            each = capacity // length
            full, part = divmod(left, each)
            fill(capacity, opened, full, each)
            if part:
                fill(capacity, opened + full, 1, part)
            opened += full + (part > 0)
    return runs


def place(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; lengths lie between 1 and ``capacity``.

    ``pieces`` is read once and written to the shared folder; an empty table gives an empty result.
    """
    # Ids and other bytes take part by a hash.
    order = [F.xxhash64(c) if kind == "binary" else F.col(c) for c, kind in pieces.dtypes if not kind.startswith("map")]
    pieces = stored(pieces.sortWithinPartitions(length, *order), "pieces")
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    sizes = pieces.groupBy(file.alias("_file"), F.col(length).cast("int").alias("_l")).agg(F.count("*").alias("_n"), F.min(row).alias("_row"))
    counts = {r[0]: r[1] for r in sizes.groupBy("_l").agg(F.sum("_n")).collect()}
    schema = "_length long, _first long, _last long, _sequence long, _offset long"
    plan = F.broadcast(pieces.sparkSession.createDataFrame(plan_runs(counts, capacity), schema))

    # Per file and length: what to add to a row number to get the rank among all pieces of that length.
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("_l").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = sizes.select("_file", F.struct("_l", (before - F.col("_row")).alias("_shift")).alias("_entry"))
    shifts = F.broadcast(shifts.groupBy("_file").agg(F.map_from_entries(F.collect_list("_entry")).alias("_shifts")))
    ranked = pieces.withColumn("_name", file).withColumn("_at", row).join(shifts, F.col("_name") == F.col("_file"))
    ranked = ranked.withColumn("_rank", F.col("_at") + F.col("_shifts")[F.col(length).cast("int")])
    placed = ranked.join(plan, (F.col(length) == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last")))
    out = {"sequence_id": F.col("_sequence") + F.col("_rank") - F.col("_first"), "offset": F.col("_offset")}
    return placed.select(*(c for c in pieces.columns if c not in out), *(v.alias(k) for k, v in out.items()))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: its ids, packed as 32-bit integers, and its parts (offset, length, doc_id, piece, start)."""
    part = F.struct("offset", "length", "doc_id", "piece", "start", "ids")
    joined = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    return joined.select("sequence_id", ids.alias("ids"), F.transform("parts", lambda x: x.dropFields("ids")).alias("parts"))
