"""Allow and block rules for URLs, looked up in a sorted digest array.

A rule is a host and the start of a path, such as ``example.com/en/``; it fits
the host and all its subdomains, and the longest fitting rule decides.  The
rules' 64-bit xxHash keys lie sorted in one file that Spark hands to every
executor and whose pages the workers of a machine share through a memory map.
A batch of URLs is probed by two vectorised binary searches: one for the hosts
that have rules, one for their rules, with the path lengths of that host's rules
only.  The stored text is compared in full, so a hash collision decides nothing.

Defined results: a URL that is null or has no ``://`` has an empty host and
path; without a fitting rule the verdict is ``allow``; of fitting rules of equal
length, the one with the shorter host decides; of equal rules with
different verdicts, ``block`` wins.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


class RuleTable:
    """Sorted digests of rules and of their hosts over one memory-mapped file.

    A rule's value is its verdict, a host's value the path lengths of its rules.
    A host has no slash and a rule has one, so they never meet.
    Layout: number of texts, digests, ends of the texts, ends of the values, texts, values.
    """

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.int64)[0])
        self.digests, self.ends = data[8 : 8 + 8 * n].view(np.uint64), data[8 + 8 * n : 8 + 16 * n].view(np.int64)
        self.value_ends, texts = data[8 + 16 * n : 8 + 24 * n].view(np.int64), data[8 + 24 * n :]
        size = int(self.ends[-1]) if n else 0
        self.texts, self.values = texts[:size], texts[size:]

    @staticmethod
    def write(rules: dict[str, str], path: str) -> None:
        lengths: dict[str, set[int]] = {}
        for rule in rules:
            slash = rule.index("/")
            lengths.setdefault(rule[:slash], set()).add(len(rule) - slash)
        values = rules | {host: " ".join(map(str, sorted(own))) for host, own in lengths.items()}
        rows = sorted((xxhash.xxh64_intdigest(text.encode()), text.encode(), value.encode()) for text, value in values.items())
        with open(path, "wb") as file:
            for part in (np.array([len(rows)], np.int64), np.array([r[0] for r in rows], np.uint64),
                         np.cumsum([len(r[1]) for r in rows], dtype=np.int64), np.cumsum([len(r[2]) for r in rows], dtype=np.int64)):
                file.write(part.tobytes())
            file.write(b"".join(r[1] for r in rows) + b"".join(r[2] for r in rows))

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """Number of the stored text that equals each candidate, or -1."""
        digests = np.array([xxhash.xxh64_intdigest(c) for c in candidates], np.uint64)
        found = np.full(len(candidates), -1)
        places = np.searchsorted(self.digests, digests)
        open_ = np.flatnonzero(places < len(self.digests))
        open_ = open_[self.digests[places[open_]] == digests[open_]]
        for i in open_.tolist():
            place = int(places[i])
            while place < len(self.digests) and self.digests[place] == digests[i]:
                if self.text(place) == candidates[i]:
                    found[i] = place
                    break
                place += 1
        return found

    def text(self, number: int) -> bytes:
        return self.texts[self.ends[number - 1] if number else 0 : self.ends[number]].tobytes()

    def value(self, number: int) -> str:
        return self.values[self.value_ends[number - 1] if number else 0 : self.value_ends[number]].tobytes().decode()


@lru_cache(maxsize=4)
def _table(name: str) -> RuleTable:
    return RuleTable(SparkFiles.get(name))


def _rule_keys(table: RuleTable, hosts: list[str], paths: list[str], labels: list[int]) -> list[list[bytes]]:
    """For each URL, every rule that could fit it: ends of its host that have rules, with the path lengths those have."""
    ends = {}
    for host in set(hosts):
        parts = host.split(".")
        ends[host] = [".".join(parts[len(parts) - n :]) for n in labels if n <= len(parts)]
    known = sorted({end for own in ends.values() for end in own})
    found = table.find([end.encode() for end in known]).tolist()
    lengths = {end: [int(n) for n in table.value(number).split()] for end, number in zip(known, found) if number >= 0}
    return [[(end + path[:n]).encode() for end in ends[host] for n in lengths.get(end, []) if n <= len(path)] for host, path in zip(hosts, paths)]


def _judge(name: str, labels: list[int]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(name)
        for batch in batches:
            keys = _rule_keys(table, batch["host"].to_pylist(), batch["path"].to_pylist(), labels)
            found = table.find([key for own in keys for key in own]).tolist()
            rules, verdicts, at = [], [], 0
            for own in keys:
                hits = [number for number in found[at : at + len(own)] if number >= 0]
                at += len(own)
                best = max(hits, key=lambda number: len(table.text(number)), default=None)
                rules.append(None if best is None else table.text(best).decode())
                verdicts.append(ALLOW if best is None else table.value(best))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["host"], batch["path"], pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                                             ["id", "host", "path", "rule", "verdict"])

    return judge


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per URL: its id, ``host``, ``path``, the deciding ``rule`` (or null) and ``verdict``.

    ``rules`` are pairs of a rule (host, ``/`` and the rest of its path) and ``allow`` or ``block``.
    """
    verdicts = {rule: verdict for rule, verdict in sorted(rules)}
    path = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), f"url-rules-{uuid.uuid4().hex}")
    RuleTable.write(verdicts, path)
    pages.sparkSession.sparkContext.addFile(path)
    labels = sorted({rule.split("/", 1)[0].count(".") + 1 for rule in verdicts})
    host, url_path = host_and_path(F.coalesce(F.col(url_column), F.lit("")))
    kind = pages.schema[id_column].dataType.simpleString()
    return (pages.select(F.col(id_column).alias("id"), host.alias("host"), url_path.alias("path"))
            .mapInArrow(_judge(os.path.basename(path), labels), f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_column))
