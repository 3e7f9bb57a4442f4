"""Periodic per-key reports on a stream, driven by registered timers.

A row that finds no timer pending arms one, ``period`` after the row; when it
fires, the key's lifetime count of rows is reported. State is kept in RocksDB on the
executors and in the query's checkpoint, so armed timers survive a restart and fire
without a further row of their key. See :mod:`tidemark.operators.timers` for the table form.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.functions.timecols import Duration, to_ms
from tidemark.streaming.state import use_disk_backed_state


class _Reports(StatefulProcessor):
    """Keeps one record per key: the rows counted, the deadline pending, and the times of rows still waiting for the watermark."""

    def __init__(self, key: str, period_ms: int):
        self.key, self.period = key, period_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.record = handle.getValueState("record", "counted long, pending long, waiting array<long>")

    def _record(self) -> tuple[int, int | None, list[int]]:
        return tuple(self.record.get()) if self.record.exists() else (0, None, [])

    def _reports(self, key: tuple, fired: list[tuple[int, int]]) -> Iterator[pd.DataFrame]:
        if fired:
            at, counts = zip(*fired)
            yield pd.DataFrame({self.key: [key[0]] * len(fired), "fire_ts": pd.to_datetime(at, unit="us"), "cnt": counts})

    def close(self) -> None:
        pass


class _ClockReports(_Reports):
    """Reports by the clock: rows count when they arrive."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        counted, pending, _ = self._record()
        if pending is None:
            pending = timerValues.getCurrentProcessingTimeInMs() + self.period
            self.handle.registerTimer(pending)
        self.record.update((counted + sum(map(len, rows)), pending, []))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        counted, pending, _ = self._record()
        self.record.update((counted, None, []))
        return self._reports(key, [(pending * 1000, counted)])


class _EventReports(_Reports):
    """Reports by event time: rows count in order of time, once the watermark has passed them."""

    def _settle(self, key: tuple, new: list[int], watermark_ms: int) -> Iterator[pd.DataFrame]:
        """Count the rows before the watermark, fire the timers between them, and wake up for what is next."""
        period, limit, fired = self.period * 1000, watermark_ms * 1000, []
        counted, pending, waiting = self._record()
        waiting = sorted([*waiting, *new])
        passed = bisect_left(waiting, limit)
        for us in waiting[:passed]:
            if pending is not None and pending < us:
                fired.append((pending, counted))
                pending = None
            counted += 1
            pending = us + period if pending is None else pending
        if pending is not None and pending < limit:
            fired.append((pending, counted))
            pending = None
        self.record.update((counted, pending, waiting[passed:]))
        if wakes := [*waiting[passed : passed + 1], *([] if pending is None else [pending])]:
            self.handle.registerTimer(max(min(wakes) // 1000, watermark_ms) + 1)
        return self._reports(key, fired)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [us for frame in rows for us in frame.iloc[:, 1].astype("datetime64[us]").astype("int64").tolist()]
        return self._settle(key, new, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._settle(key, [], timerValues.getCurrentWatermarkInMs())


def periodic_count_stream(stream: DataFrame, key: str, period: Duration, time_col: str | None = None) -> DataFrame:
    """One row per timer firing: ``key``, ``fire_ts`` and the lifetime ``cnt``.

    With ``time_col``, on which the stream has a watermark, timers follow event time and
    reports equal those of the table form for rows that are not late. Without it they
    follow the clock of the executors. Rows with a null key are ignored.
    """
    use_disk_backed_state(stream.sparkSession)
    known = stream.where(F.col(key).isNotNull())
    rows = known.select(key, time_col) if time_col else known.select(key)
    schema = T.StructType([stream.schema[key], T.StructField("fire_ts", T.TimestampType()), T.StructField("cnt", T.LongType())])
    processor, mode = (_EventReports, "EventTime") if time_col else (_ClockReports, "ProcessingTime")
    return rows.groupBy(key).transformWithStateInPandas(processor(key, to_ms(period)), schema, "append", mode)
