"""Alerts for journal entries that stay unbalanced on a stream of ledger lines.

The lines of an entry may arrive in several batches, so an entry is only
reported when its debit and credit still differ a set time after the line that
unbalanced it.  Entries are dealt to buckets by a hash, and the state of a
bucket is read and written as one text, as every access to state costs far more
than a line.  It holds the gap of each entry and one bit per line number seen,
so a line that arrives twice counts once.  Timers and state live in the
checkpoint; an entry gives one alert, also across restarts.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerlake.functions.text import parse_amount, trim_ws
from ledgerlake.streaming.control_totals import start_with_disk_state

ALERT_SCHEMA = "delivery_id bigint, JournalCode string, EcritureNum string, lines bigint, gap decimal(38,6)"
_KEY = ["delivery_id", "JournalCode", "EcritureNum"]
_BUCKETS = 1 << 16
# Line numbers whose bits share one number.
_BITS = 64
# When an entry's wait ends, in milliseconds; or that it does not wait, or was reported.
_CALM, _REPORTED = 0, -1


class _Entry:
    """Gap and lines of one entry, the end of its wait, and the line numbers seen."""

    __slots__ = ("gap", "lines", "due", "seen")

    def __init__(self, gap: str = "0", lines: int = 0, due: int = _CALM, seen: list[list[int]] | None = None):
        self.gap, self.lines, self.due, self.seen = Decimal(gap), lines, due, dict(seen or [])

    def add(self, line_no: int, amount: Decimal) -> None:
        block, bit = divmod(line_no, _BITS)
        bits = self.seen.get(block, 0)
        if not bits >> bit & 1:
            self.seen[block] = bits | 1 << bit
            self.gap, self.lines = self.gap + amount, self.lines + 1

    def stored(self) -> list:
        return [str(self.gap), self.lines, self.due, list(self.seen.items())]


class _EntryWatch(StatefulProcessor):
    """The entries of one bucket, with a timer for those that do not balance."""

    def __init__(self, wait_ms: int):
        self._wait_ms = wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._state = handle.getValueState("entries", "entries string")

    def _load(self) -> dict[tuple, _Entry]:
        state = self._state.get()
        return {tuple(key): _Entry(*entry) for key, entry in json.loads(state[0])} if state else {}

    def _save(self, entries: dict[tuple, _Entry]) -> None:
        self._state.update((json.dumps([[key, entry.stored()] for key, entry in entries.items()], separators=(",", ":")),))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        entries, changed = self._load(), set()
        for delivery, journal, number, line_no, amount, _ in rows:
            name = (delivery, journal, number)
            if name not in entries:
                entries[name] = _Entry()
            entries[name].add(line_no, amount)
            changed.add(name)
        unbalanced = [entries[name] for name in changed if entries[name].gap and entries[name].due == _CALM]
        if unbalanced:
            due = timerValues.getCurrentProcessingTimeInMs() + self._wait_ms
            self._handle.registerTimer(due)
            for entry in unbalanced:
                entry.due = due
        self._save(entries)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        entries, now = self._load(), expiredTimerInfo.getExpiryTimeInMs()
        ended = [(name, entry) for name, entry in entries.items() if _CALM < entry.due <= now]
        for _, entry in ended:
            entry.due = _REPORTED if entry.gap else _CALM
        self._save(entries)
        for (delivery, journal, number), entry in ended:
            if entry.gap:
                yield Row(delivery_id=delivery, JournalCode=journal, EcritureNum=number, lines=entry.lines, gap=entry.gap)


def balance_alerts(lines: DataFrame, wait_seconds: float) -> DataFrame:
    """One row per entry of the stream ``lines`` that is still unbalanced after ``wait_seconds``."""
    typed = lines.select("delivery_id", trim_ws("JournalCode").alias("JournalCode"), trim_ws("EcritureNum").alias("EcritureNum"), "line_no",
                         (parse_amount("Debit") - parse_amount("Credit")).cast("decimal(38,6)").alias("amount"))
    dealt = typed.select("*", F.pmod(F.xxhash64(*_KEY), F.lit(_BUCKETS)).alias("bucket"))
    return dealt.groupBy("bucket").transformWithState(_EntryWatch(int(wait_seconds * 1000)), ALERT_SCHEMA, "Append", "ProcessingTime")


def start_balance_alerts(lines: DataFrame, out: str, checkpoint: str, wait_seconds: float = 3600, every: str = "1 second"):
    """Start the job; the alerts of each micro-batch go to ``out``/batch=<id>, which a replayed batch rewrites."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id:012d}"))

    writer = (balance_alerts(lines, wait_seconds).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch).trigger(processingTime=every))
    return start_with_disk_state(lines.sparkSession, writer)


def finish(query, rows: int, wait_seconds: float) -> None:
    """Stop the job once it has read ``rows`` lines and every wait they started is over.

    The job itself never ends, as timers may fire without new lines.
    """
    read: dict[int, int] = {}
    while query.isActive and sum(read.values()) < rows:
        time.sleep(0.2)
        # Spark remembers the latest batches only.
        read |= {p["batchId"]: p["numInputRows"] for p in query.recentProgress if p["numInputRows"]}
    last = query.lastProgress["batchId"] if rows else -1
    time.sleep(wait_seconds)
    # The first batch that began after the wait reports what is left; a batch under way may have begun before.
    while query.isActive and rows and query.lastProgress["batchId"] < last + 3:
        time.sleep(0.2)
    if query.exception() is not None:
        raise query.exception()
    query.stop()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts given so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(out).drop("batch")
