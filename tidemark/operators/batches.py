"""Grouped pandas logic over batches that hold whole groups.

``applyInPandas`` calls the function once per group, which costs a round
trip per group; with many small groups (one per user and window) that
overhead dominates. Here rows are hash-partitioned on the group columns,
sorted within each partition and streamed to ``mapInPandas`` in Arrow
batches. A group cut by a batch boundary is held back and completed with
the next batch, so the function always sees whole groups, many at a time,
and can work on them with vectorised pandas ``groupby`` code. Memory per
task is one batch plus the largest group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _in_last_group(pdf: pd.DataFrame, group_cols: list[str]) -> np.ndarray:
    same_as_last = np.ones(len(pdf), dtype=bool)
    for c in group_cols:
        v = pdf[c].to_numpy()
        same_as_last &= pd.Series(v).eq(v[-1]).to_numpy() | (pd.isna(v) & pd.isna(v[-1]))
    return same_as_last


def whole_groups(
    df: DataFrame,
    group_cols: list[str],
    sort_cols: list[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema,
    partition_cols: list | None = None,
) -> DataFrame:
    """Apply ``fn`` to batches of complete groups of ``group_cols``.

    Within a batch, rows are sorted by ``group_cols`` then ``sort_cols``.
    ``partition_cols`` (default ``group_cols``) decide which task gets a
    group; they must be a function of the group columns.
    """
    parts = partition_cols if partition_cols is not None else [F.col(c) for c in group_cols]
    ordered = df.repartition(*parts).sortWithinPartitions(*group_cols, *sort_cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            if held is not None and len(held):
                pdf = pd.concat([held, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = _in_last_group(pdf, group_cols)
            held = pdf[last]
            done = pdf[~last]
            if len(done):
                yield fn(done.reset_index(drop=True))
        if held is not None and len(held):
            yield fn(held.reset_index(drop=True))

    return ordered.mapInPandas(run, schema)
