"""Interleaving document sources to target weights, by Pfair scheduling.

Every source is cut into blocks of documents.  In a cycle of C slots, a source
with a share of a slots releases its j-th block at slot floor(j C / a) and must
place it before slot ceil((j + 1) C / a); earliest deadline first then keeps
every source less than one block from its target weight at every slot.

A cycle is longer than any table, so shares hold the weights without a rounding
error that could add up.  When a source has no blocks left, the others go on in
proportion to their weights, so every document is placed once.
Sources without a weight follow after all others.

The schedule depends only on the number of documents of each source, and holds
one number per block.  Documents
are numbered in parts of bounded size, so a source with most of the documents
does not end up in one task.

Defined results: a null source is a source of its own; repeated rows are placed
one by one; null ids come first within their source.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged

BLOCK_DOCUMENTS = 16
CYCLE_SLOTS = 1 << 50
PART_DOCUMENTS = 5_000
# Blocks of a source whose slots are kept in one row.
ROW_BLOCKS = 256


def pfair_cycle(shares: dict[str | None, int]) -> Iterator[str | None]:
    """The source of each slot in one cycle of ``sum(shares)`` slots."""
    slots = sum(shares.values())
    # The next block of every source: (release, deadline, named, source, number).
    waiting = [(0, -(-slots // a), source is not None, source or "", 0) for source, a in shares.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, bool, str, int]] = []
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, named, name, number = heapq.heappop(ready)
        source = name if named else None
        share, number = shares[source], number + 1
        heapq.heappush(waiting, (number * slots // share, -(-(number + 1) * slots // share), named, name, number))
        yield source


def _schedule(blocks: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, array]:
    """The slot of every block of each source."""
    left, slots, at = dict(blocks), {s: array("q") for s in blocks}, 0
    while left:
        active = {s: weights.get(s, 0.0) for s in left if weights.get(s, 0.0) > 0} or dict.fromkeys(left, 1.0)
        total = sum(active.values())
        for source in pfair_cycle({s: max(1, round(CYCLE_SLOTS * w / total)) for s, w in active.items()}):
            slots[source].append(at)
            at += 1
            left[source] -= 1
            if not left[source]:
                del left[source]
                break
    return slots


def tempered_weights(docs: DataFrame, source_column: str = "source", power: float = 0.5) -> dict[str | None, float]:
    """Target weights in proportion to a power of each source's size: below 1, small sources gain."""
    counts = {r[0]: r[1] ** power for r in docs.groupBy(source_column).count().collect()}
    return {source: n / sum(counts.values()) for source, n in counts.items()}


def mix_sources(docs: DataFrame, weights: dict[str | None, float], id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """Every document as ``row`` (all its columns), with its ``block`` in its source, ``slot`` and ``position`` in the mix.

    Positions are unique and ascending, with gaps after a source's last block.
    Documents of a source come in the order of a hash of their id.
    """
    spark = docs.sparkSession
    key, order = F.col(source_column).cast("string"), F.xxhash64(F.lit("mix"), F.col(id_column))
    counts = {r["source"]: r["count"] for r in docs.select(key.alias("source")).groupBy("source").count().collect()}
    slots = _schedule({s: ceil(n / BLOCK_DOCUMENTS) for s, n in counts.items()}, weights)
    schedule = spark.createDataFrame([(s, ceil(n / PART_DOCUMENTS)) for s, n in counts.items()], "mixed string, parts long")
    places = staged(spark.createDataFrame([(s, i // ROW_BLOCKS, of[i : i + ROW_BLOCKS].tolist()) for s, of in slots.items() for i in range(0, len(of), ROW_BLOCKS)],
                                          "placed string, placed_row long, slots array<long>"), "mix-slots")

    # The hash order of a source is cut into equal ranges, each numbered on its own.
    unit = F.shiftrightunsigned(order, 11) / F.lit(float(1 << 53))
    rows = (docs.select(F.struct("*").alias("row"), key.alias("source"), F.col(id_column).alias("id"), order.alias("order"), unit.alias("unit"))
            .join(schedule, F.col("source").eqNullSafe(F.col("mixed"))).drop("mixed")
            .withColumn("part", F.floor(F.col("unit") * F.col("parts"))))
    sizes = (docs.select(key.alias("sized"), unit.alias("unit")).join(schedule, F.col("sized").eqNullSafe(F.col("mixed")))
             .groupBy("sized", F.floor(F.col("unit") * F.col("parts")).alias("sized_part")).count())
    earlier = Window.partitionBy("sized").orderBy("sized_part").rowsBetween(Window.unboundedPreceding, -1)
    # Written first: its true size lets the join leave the documents where they are.
    before = staged(sizes.select("sized", "sized_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "mix-parts")
    ranked = (rows.withColumn("within", F.row_number().over(Window.partitionBy("source", "part").orderBy("order", "id")) - 1)
              .join(before, F.col("source").eqNullSafe(F.col("sized")) & (F.col("part") == F.col("sized_part")))
              .withColumn("rank", F.col("before") + F.col("within"))
              .withColumn("block", F.floor(F.col("rank") / BLOCK_DOCUMENTS)))
    slot = F.element_at("slots", (F.col("block") % ROW_BLOCKS + 1).cast("int"))
    return (ranked.join(places, F.col("source").eqNullSafe(F.col("placed")) & (F.floor(F.col("block") / ROW_BLOCKS) == F.col("placed_row")))
            .select("row", "block", slot.alias("slot"), "rank")
            .select("row", "block", "slot", (F.col("slot") * BLOCK_DOCUMENTS + F.col("rank") % BLOCK_DOCUMENTS).alias("position")))
