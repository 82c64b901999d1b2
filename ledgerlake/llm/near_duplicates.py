"""Near-duplicate documents by MinHash.

Method: every document becomes the set of its five-word shingles; 128 universal
hash minima of the set are its signature; 32 bands of four minima put similar
documents into common buckets (two documents of similarity 0.75 share one with
probability 1 - 5e-6).  Links are confirmed on full sets, and connected
components come from alternating large-star and small-star steps.

Buckets never expand into all their pairs:

* Documents with equal sets are one node (equality by count and a 128-bit sum).
* Each bucket names a hub, the member that shares most buckets with others.
  The original of a family of edited copies is such a member.  Members are
  compared with their hubs only: first signatures, then full sets.
* What remains are buckets whose members still belong to several components.
  Only there are the members outside the largest component compared with the
  rest, on full sets, in blocks of bounded size.

Result for odd input: texts that are null or without words have no shingles and
link with nothing; rows without an id stand alone; an id that repeats with other
texts is one document, linked through any of them; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.shingles import mix, shingle_sets, text_slices
from ledgerlake.llm.staging import staged

PERMUTATIONS = 128
BAND_ROWS = 4
# Four standard deviations of a 128-minima estimate at similarity 0.75.
SIGNATURE_SLACK = 0.15
HUB_MEMBERS = 256
BLOCK_MEMBERS = 1024

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)

_SIGNATURE_SCHEMA = "doc long, n_shingles long, sum_a long, sum_b long, buckets array<long>, signature array<smallint>"


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per set, one column per hash function: the smallest 32-bit hash."""
    result = np.empty((len(starts), PERMUTATIONS), np.uint64)
    hashed = np.empty_like(values)
    for i in range(PERMUTATIONS):
        np.multiply(values, _FACTORS[i], out=hashed)
        np.add(hashed, _SHIFTS[i], out=hashed)
        result[:, i] = np.minimum.reduceat(hashed, starts)
    return result >> np.uint64(32)


def _lists(rows: np.ndarray, present: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Equal-length rows as an Arrow list array, null where ``present`` is false."""
    offsets = np.concatenate([[0], np.cumsum(present * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, mask=np.append(~present, False)), pa.array(rows.ravel(), kind))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        values, bounds = shingle_sets(part["text"])
        counts = np.diff(bounds)
        full = counts > 0
        starts = bounds[:-1][full]
        sums = np.zeros((2, len(counts)), np.uint64)
        minima = np.empty((0, PERMUTATIONS), np.uint64)
        if len(starts):
            sums[0, full] = np.add.reduceat(mix(values), starts)
            sums[1, full] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), starts)
            minima = _minima(values, starts)
        bands = minima.reshape(len(minima), PERMUTATIONS // BAND_ROWS, BAND_ROWS)
        keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
        for i in range(BAND_ROWS):
            keys = mix(keys ^ bands[:, :, i]) + np.uint64(i + 1)
        yield pa.RecordBatch.from_arrays(
            [part["doc"], pa.array(counts), *(pa.array(s.view(np.int64)) for s in sums),
             _lists(keys.view(np.int64), full, pa.int64()), _lists(minima.astype(np.uint16).view(np.int16), full, pa.int16())],
            ["doc", "n_shingles", "sum_a", "sum_b", "buckets", "signature"])


def _similar(shared: np.ndarray, size_a: int, size_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (size_a + size_b - shared)


def _confirm_hubs(percent: int):
    """Rows sorted by group, the hub first: yields the members whose full set is similar enough to the hub's."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, hubs = None, []
        for part in text_slices(batches):
            values, bounds = shingle_sets(part["text"])
            hub_ids, numbers, docs = (part[c].to_pylist() for c in ("hub", "part", "doc"))
            links = []
            for i, (hub, number, doc) in enumerate(zip(hub_ids, numbers, docs)):
                own = values[bounds[i] : bounds[i + 1]]
                if group != (hub, number):
                    group, hubs = (hub, number), []
                if doc == hub:
                    hubs.append(own.copy())
                elif any(_similar(len(np.intersect1d(own, h, assume_unique=True)), len(own), len(h), percent) for h in hubs):
                    links.append((doc, hub))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["u", "v"])

    return confirm


def _links_of_block(members: list[tuple[int, int, bytes]], percent: int) -> Iterator[tuple[int, int]]:
    """Links between members ``(doc, component, set)`` of different components."""
    docs, parts, sets = zip(*members)
    sets = [np.frombuffer(s, np.uint64) for s in sets]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.array(parts)
    labels, counts = np.unique(parts, return_counts=True)
    flags = np.zeros(len(distinct), np.int32)
    for i in np.flatnonzero(parts != labels[counts.argmax()]):
        own = numbers[starts[i] : starts[i] + sizes[i]]
        flags[own] = 1
        shared = np.add.reduceat(flags[numbers], starts)
        flags[own] = 0
        for j in np.flatnonzero(_similar(shared, sizes[i], sizes, percent) & (parts != parts[i])):
            yield docs[i], docs[j]


def _confirm_blocks(percent: int):
    """Rows sorted by block: yields the links between its members of different components."""

    def rows(batches):
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("bucket", "low", "high", "doc", "component", "shingles")))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in groupby(rows(batches), key=lambda r: r[:3]):
            links = sorted(set(_links_of_block([r[3:] for r in block], percent)))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["u", "v"])

    return confirm


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        values, bounds = shingle_sets(part["text"])
        yield pa.RecordBatch.from_arrays(
            [part["doc"], pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["doc", "shingles"])


def _hub_candidates(members: DataFrame, nodes: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs ``(doc, hub)`` of each bucket's members and its hub whose signatures agree well enough."""
    weight = members.groupBy("doc").agg(F.sum("size").alias("weight"))
    hubs = (members.join(weight, "doc").groupBy("bucket")
            .agg(F.max(F.struct("weight", (-F.col("doc")).alias("doc"))).alias("top"))
            .select("bucket", (-F.col("top.doc")).alias("hub")))
    pairs = members.join(hubs, "bucket").where("doc <> hub").select("doc", "hub").distinct()
    signatures = nodes.select("doc", "signature")
    agreeing = F.aggregate(F.zip_with("signature", "hub_signature", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    return (pairs.join(signatures, "doc")
            .join(signatures.select(F.col("doc").alias("hub"), F.col("signature").alias("hub_signature")), "hub")
            .where(agreeing >= PERMUTATIONS * (min_similarity - SIGNATURE_SLACK)).select("doc", "hub").distinct())


def _hub_links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs confirmed on full sets; the members of a large hub are dealt to several tasks, each with the hub's text."""
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / HUB_MEMBERS).alias("parts"))
    dealt = pairs.join(parts, "hub").select("hub", F.pmod(F.xxhash64("doc"), "parts").alias("part"), "doc")
    rows = dealt.unionByName(dealt.select("hub", "part", F.col("hub").alias("doc")).distinct())
    return (rows.join(texts, "doc").select("hub", "part", "doc", "text").repartition("hub", "part")
            .sortWithinPartitions("hub", "part", F.col("doc") != F.col("hub"))
            .mapInArrow(_confirm_hubs(percent), "u long, v long"))


def _remaining_links(members: DataFrame, components: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links inside buckets whose members belong to several components."""
    labelled = staged(members.where("size > 2").join(components.withColumnRenamed("u", "doc"), "doc", "left")
                      .select("bucket", "doc", "size", F.coalesce("component", "doc").alias("component")), "bucket-components")
    several = labelled.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("bucket")
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    open_members = (labelled.join(several, "bucket").withColumn("blocks", blocks).withColumn("own", own)
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc", "component"))
    open_members = staged(open_members, "open-buckets")
    sets = texts.join(open_members.select("doc").distinct(), "doc", "left_semi").mapInArrow(_sets, "doc long, shingles binary")
    return (open_members.join(sets, "doc").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .mapInArrow(_confirm_blocks(percent), "u long, v long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that the document reaches over links of
    ``min_percent`` Jaccard similarity or more; ``kept`` marks that document.
    """
    corpus = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    signed = staged(corpus.mapInArrow(_signatures, _SIGNATURE_SCHEMA), "signatures")

    same_set = ["n_shingles", "sum_a", "sum_b"]
    first = staged(signed.where("n_shingles > 0 and doc is not null").groupBy(*same_set).agg(F.min("doc").alias("first_doc")), "distinct-sets")
    copies = signed.select("doc", *same_set).join(first, same_set).where("doc <> first_doc").select(F.col("doc").alias("u"), F.col("first_doc").alias("v"))
    nodes = staged(signed.join(first.select(F.col("first_doc").alias("doc"), *same_set), ["doc", *same_set], "left_semi"), "set-signatures")

    rows = nodes.select("doc", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = staged(rows.join(shared, "bucket"), "bucket-members")

    pairs = staged(_hub_candidates(members, nodes, min_percent / 100), "hub-candidates")
    texts = staged(corpus.join(members.select("doc").distinct(), "doc", "left_semi"), "candidate-texts")
    links = staged(_hub_links(pairs, texts, min_percent), "hub-links")
    rest = _remaining_links(members, connected_components(links), texts, min_percent)
    components = connected_components(links.unionByName(rest).unionByName(copies))

    component = F.coalesce("component", "doc")
    return (signed.select("doc", "n_shingles").join(components.withColumnRenamed("u", "doc"), "doc", "left")
            .select(F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept")))
