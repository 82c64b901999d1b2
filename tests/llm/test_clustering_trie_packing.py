"""Clusters, conversation prefixes and packed sequences against plain versions of the same results."""

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import conversation_trie
from ledgerlake.llm.centroid_clustering import cluster_vectors, nearest_centroids
from ledgerlake.llm.conversation_trie import group_turns, prefix_trie
from ledgerlake.llm.packing import SumOfSquares, packed_pieces, read_packed, write_packed

VECTORS = "vec_id long, embedding array<float>, cluster string"


def _plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    vectors = np.array([v for _, v in kept])
    centroids = vectors[:clusters].copy()

    def assign():
        return ((vectors[:, None] - centroids) ** 2).sum(axis=2)

    for _ in range(rounds):
        nearest = assign().argmin(axis=1)
        centroids = np.array([vectors[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)])
    distances = assign()
    return sorted((i, int(d.argmin()), int(d.min())) for (i, _), d in zip(kept, distances)), centroids.tolist()


def test_clusters_equal_a_full_comparison(spark):
    rng = random.Random(3)
    rows = [(i, [float(np.float32(rng.choice([-1, 0, 2]) + rng.gauss(0, 0.4))) for _ in range(4)]) for i in range(300)]
    rows += [(300, rows[7][1]), (301, rows[7][1]), (302, None), (303, [1.0]), (304, [1.0, None, 0.0, 0.0]), (305, [float("nan")] * 4), (306, [float("inf")] * 4), (307, [])]
    expected, centroids = _plain_clusters(rows, 7, 3)
    found = cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows], VECTORS), clusters=7, components=4).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == expected
    assert all(r["centroid"] == centroids[r["cluster"]] for r in found)
    assert {r["inertia"] for r in found} == {sum(d for _, _, d in expected)}
    assert all(r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"]) for r in found)


def test_clusters_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5], "a"), (1, [0.5, 0.5], "a"), (None, [9.0, 9.0], "b")], VECTORS)
    assert sorted(r["distance"] for r in cluster_vectors(few, components=2).collect()) == [0, 0, 0]
    assert cluster_vectors(few.where("vec_id = 5"), components=2).count() == 0


def test_pivots_spare_exact_distances():
    rng = np.random.default_rng(4)
    centres = rng.integers(-2000, 2000, (8, 16))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-20, 20, (400, 16))
    to_pivots = np.sqrt(((vectors[:, None] - centres) ** 2).sum(axis=2)).astype(np.float32)
    cluster, distance, exact = nearest_centroids(vectors, to_pivots, centres, centres)
    everything = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert (cluster == everything.argmin(axis=1)).all() and (distance == everything.min(axis=1)).all()
    assert exact < 2 * len(vectors)


def _plain_trie(conversations):
    nodes = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns) == depth))
    rows = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(i) for i in sorted(i for i, ended in members if ended))
        rows.append((min(members)[0], len(node), min(nodes[node[:-1]])[0] if node else None, len(members), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("chunk", [3, 50_000])
def test_trie_equals_a_plain_one(spark, monkeypatch, chunk):
    """Chat turns made up for this test; many conversations are copies, so shards cut through one node."""
    monkeypatch.setattr(conversation_trie, "CHUNK_IDS", chunk)
    rng = random.Random(5)
    turns = [("user", "hello"), ("user", ""), ("assistant", "hé 👋"), ("", "a" * 3000), ("system", "ab"), ("systema", "b")]
    conversations = [(i, [rng.choice(turns) for _ in range(rng.randrange(6))]) for i in range(120)]
    conversations += [(i, [turns[0], turns[2], turns[4]]) for i in range(1000, 1120)] + [(5000, [turns[3]] * 40)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in conversations], "conv_id long, turns array<struct<role: string, text: string>>, depth int")
    assert sorted(map(tuple, prefix_trie(frame).collect()), key=str) == _plain_trie(conversations)


def test_trie_of_odd_rows(spark):
    """Nulls are empty texts, conversations without an id are left out; the turns are made up."""
    kind = "conv_id long, turns array<struct<role: string, text: string>>"
    frame = spark.createDataFrame([(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (None, [("user", "x")]), (4, [("", "")])], kind)
    found = {r["depth"]: r for r in prefix_trie(frame).collect()}
    assert (found[0]["n_convs"], found[1]["n_convs"], found[1]["conv_id"], len(found)) == (5, 3, 3, 2)
    assert found[1]["ends_sha256"] == hashlib.sha256(b"3,4,4").hexdigest()
    assert prefix_trie(frame.where("conv_id = 9")).count() == 0


def test_turns_are_grouped_in_order(spark):
    """Made-up turns: without a number first, equal numbers by role and text."""
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "b")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in group_turns(frame, ["conv_id"]).first()["turns"]] == [("", "a"), ("user", ""), ("user", "b"), ("user", "c")]


def test_level_keeps_the_sum_of_squares_smallest():
    rng, size = random.Random(6), 32
    packer = SumOfSquares(size)
    for number in range(400):
        length = rng.randrange(1, size)
        counts = [len(level) for level in packer.at_level]

        def squares(level):
            after = counts.copy()
            after[level] -= level > 0
            if level + length < size:
                after[level + length] += 1
            return sum(n * n for n in after)

        options = {level: squares(level) for level in range(size - length + 1) if level == 0 or counts[level]}
        assert options[packer.best_level(length)] == min(options.values())
        packer.place(((number, length), 0, np.full(length, number, np.int32)))


def _tokens(definition, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(definition).encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_hold_every_token_once(spark, scratch, vocabulary):
    rng = random.Random(7)
    odd = [None, "", " ", " It's a\ttest\r\n", "Ünï cöde Σ ΟΔΟΣ é ́x", "don't 'quote'", "x" * 5000, "word " * 3000, "<|endoftext|> a"]
    texts = odd + [" ".join(rng.choice(["Alpha", "beta,", "42", "don't", "λόγος"]) for _ in range(rng.randrange(200))) for _ in range(150)]
    rows = [(i % 140 if i else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").coalesce(3)
    definition, path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), os.path.join(scratch, "packed")
    write_packed(docs, path, definition, sequence_tokens=256)
    sequences = read_packed(spark, path).collect()
    assert len({s["sequence_id"] for s in sequences}) == len(sequences)
    parts = {}
    for s in sequences:
        # No padding: full, or a power of two.
        assert len(s["ids"]) <= 256 and len(s["ids"]).bit_count() == 1
        at = 0
        for p in s["pieces"]:
            parts.setdefault((p["doc_id"], p["doc_tokens"]), []).append((p["start"], s["ids"][at : at + p["length"]]))
            at += p["length"]
        assert at == len(s["ids"])
    expected = {}
    for doc_id, text, _ in rows:
        ids = _tokens(definition, text)
        expected.setdefault((doc_id, len(ids)), []).extend(ids)
    assert {k: sorted(i for _, ids in v for i in ids) for k, v in parts.items()} == {k: sorted(v) for k, v in expected.items()}
    assert all(sum((ids for _, ids in sorted(v)), []) == expected[k] for k, v in parts.items() if len(expected[k]) == k[1])
    digests = packed_pieces(read_packed(spark, path))
    assert digests.agg(F.sum("length")).first()[0] == sum(map(len, expected.values()))
    write_packed(docs.limit(0), os.path.join(scratch, "none"), definition)
    assert packed_pieces(read_packed(spark, os.path.join(scratch, "none"))).count() == 0
