"""Prefix trie of conversations: which openings conversations share, and what storing them once saves.

A node is a distinct sequence of first turns.  A conversation becomes a path of
one digest per turn, so all conversations below a node are neighbours in the
order of paths.  The work is split by a splitter skeleton:

* A bounded sample gives the paths at which the order is cut into shards, by
  path and id, so even many copies of one conversation spread over shards.
* Only prefixes of these splitters can have conversations in several shards.
  They form the skeleton, a small trie that every task receives.
* Each sorted shard finishes all other nodes on its own, in one pass that holds
  the open nodes of the current path.  For skeleton nodes it gives partial
  aggregates, which are reduced by node and then added up along the skeleton.

The digest of the conversations that end at a node is sequential by nature.
For a skeleton node it reads their ids as chunks of text, in order, in one task
that holds one chunk at a time.

Defined results: a null role or text is empty; a conversation without turns ends
at the root; repeated ids are conversations of their own; rows without an id are
left out; an empty table has no nodes.  A conversation is one row throughout,
20 bytes a turn without its texts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged

TURN_BYTES = 16
# Conversations looked at to place one splitter.
SAMPLED_PER_SHARD = 16
CHUNK_IDS = 50_000
BATCH_NODES = 10_000

_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_FOUND = _NODES + ", parent_node int, node int, length long, ends string, last long"
_FOUND_NAMES = [column.split()[0] for column in _FOUND.split(", ")]
_FOUND_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[column.split()[1]] for column in _FOUND.split(", ")]


def group_turns(turns: DataFrame, keys: list[str], turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation from one row per turn: ``keys`` and ``turns``, its roles and texts in order.

    Turns without a number come first; equal numbers are ordered by role and text.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))
    return turns.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _paths(conversations: DataFrame, id_column: str, turns_column: str) -> DataFrame:
    """``id``, ``path`` (one digest per turn) and ``lengths`` (code points of each text)."""
    def text(turn):
        return F.coalesce(turn["text"], F.lit(""))

    def digest(turn):
        # The role's digest has a fixed width, so no other role and text give the same input.
        return F.substring(F.sha2(F.concat(F.sha2(F.coalesce(turn["role"], F.lit("")), 256), text(turn)), 256), 1, 2 * TURN_BYTES)

    turns = F.coalesce(turns_column, F.array())
    return conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.char_length(text(t))).alias("lengths"))


def _splitters(paths: DataFrame, rows: int, shards: int) -> list[tuple[bytes, int]]:
    """Ascending ``(path, id)`` at which shards after the first begin, from at most a few sampled rows per shard."""
    parts = 1 << 40
    sample = paths.where(F.pmod(F.xxhash64(F.lit("splitters"), "id"), F.lit(parts)) < min(parts, shards * SAMPLED_PER_SHARD * parts // rows))
    tiles = sample.select(F.struct("path", "id").alias("at"), F.ntile(shards).over(Window.orderBy("path", "id")).alias("tile"))
    return sorted({(bytes(r[0]["path"]), r[0]["id"]) for r in tiles.groupBy("tile").agg(F.min("at")).where("tile > 1").select("min(at)").collect()})


def _skeleton(splitters: list[tuple[bytes, int]]) -> dict[bytes, int]:
    """Number of every prefix of a splitter, parents before children."""
    return {path: number for number, path in enumerate(sorted({b""} | {path[:end] for path, _ in splitters for end in range(0, len(path) + 1, TURN_BYTES)}))}


def _into_shards(splitters: list[tuple[bytes, int]]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [bisect_right(splitters, at) for at in zip(batch["path"].to_pylist(), batch["id"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.int32())], [*batch.schema.names, "shard"])

    return place


class _Node:
    """A node that is open while its conversations pass by."""

    __slots__ = ("number", "length", "id", "members", "children", "leaves", "saved", "ends", "finished")

    def __init__(self, number: int | None, length: int):
        self.number, self.length, self.id = number, length, None
        self.members = self.children = self.leaves = self.saved = 0
        # Ids that end here: a running digest, or the ids themselves for a node of the skeleton.
        self.ends = None
        # Children that wait for this node's smallest id.
        self.finished: list[tuple] = []

    def add(self, other_id: int, members: int) -> None:
        self.id = other_id if self.id is None else min(self.id, other_id)
        self.members += members


class _Shard:
    """Builds the nodes of conversations that come in the order of their paths."""

    def __init__(self, skeleton: dict[bytes, int]):
        self.skeleton, self.rows, self.path, self.open = skeleton, [], b"", [_Node(0, 0)]

    def _end(self, node: _Node, conv_id: int) -> None:
        node.add(conv_id, 1)
        if node.number is None:
            if node.ends is None:
                node.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                node.ends.update(b",%d" % conv_id)
            return
        node.ends = node.ends or []
        node.ends.append(conv_id)
        if len(node.ends) == CHUNK_IDS:
            self._give_ends(node)

    def _give_ends(self, node: _Node) -> None:
        if node.ends:
            self.rows.append((node.ends[0], *[None] * 8, node.number, None, ",".join(map(str, node.ends)), node.ends[-1]))
            node.ends = None

    def _close(self) -> None:
        node, depth = self.open.pop(), len(self.open)
        if node.number is not None:
            self._give_ends(node)
            self.rows.append((node.id, depth, None, node.members, node.children, node.leaves, node.saved, None, None, node.number, node.length, None, None))
            return
        parent = self.open[-1]
        self.rows += [(row[0], row[1], node.id, *row[2:], *[None] * 5) for row in node.finished]
        leaves, saved = node.leaves or 1, node.saved + (node.members - 1) * node.length
        row = (node.id, depth, node.members, node.children, leaves, saved, (node.ends or hashlib.sha256()).hexdigest())
        parent.add(node.id, node.members)
        parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved
        if parent.number is None:
            parent.finished.append(row)
        else:
            self.rows.append((row[0], row[1], None, *row[2:], parent.number, *[None] * 4))

    def add(self, conv_id: int, path: bytes, lengths: list[int]) -> None:
        shared, most = 0, min(len(self.path), len(path))
        while shared < most and self.path[shared : shared + TURN_BYTES] == path[shared : shared + TURN_BYTES]:
            shared += TURN_BYTES
        shared //= TURN_BYTES
        while len(self.open) > shared + 1:
            self._close()
        for depth in range(shared, len(lengths)):
            inside = self.open[-1].number is not None
            self.open.append(_Node(self.skeleton.get(path[: (depth + 1) * TURN_BYTES]) if inside else None, lengths[depth]))
        self.path = path
        self._end(self.open[-1], conv_id)

    def taken(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [[]] * len(_FOUND_NAMES)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, _FOUND_TYPES)], _FOUND_NAMES)


def _finish_shards(skeleton: dict[bytes, int]):
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen = _Shard(skeleton), False
        for batch in batches:
            for row in zip(batch["id"].to_pylist(), batch["path"].to_pylist(), batch["lengths"].to_pylist()):
                seen = True
                shard.add(*row)
                if len(shard.rows) >= BATCH_NODES:
                    yield shard.taken()
        while seen and shard.open:
            shard._close()
        yield shard.taken()

    return finish


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from chunks that come by node and in order."""
    current, digest = None, None
    result = []
    for batch in batches:
        for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if node != current:
                result += [(current, digest.hexdigest())] if digest else []
                current, digest = node, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    result += [(current, digest.hexdigest())] if digest else []
    yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in result], pa.int32()), pa.array([r[1] for r in result], pa.string())], ["node", "ends_sha256"])


def _skeleton_rows(skeleton: dict[bytes, int], partials: DataFrame) -> list[tuple]:
    """The skeleton's nodes from their reduced partial aggregates, added up from the deepest to the root."""
    sums = partials.groupBy("node").agg(F.min("conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"), F.max("length"))
    found = {r[0]: list(r[1:]) for r in sums.collect()}
    rows = []
    for path, number in reversed(skeleton.items()):
        conv_id, members, children, leaves, saved, length = found[number]
        leaves, saved = leaves or 1, saved + (members - 1) * length
        parent = skeleton[path[:-TURN_BYTES]] if path else None
        if parent is not None:
            above = found[parent]
            above[0] = conv_id if above[0] is None else min(above[0], conv_id)
            above[1:5] = above[1] + members, above[2] + 1, above[3] + leaves, above[4] + saved
        rows.append((number, conv_id, len(path) // TURN_BYTES, parent, members, children, leaves, saved))
    ids = {row[0]: row[1] for row in rows}
    return [(*row[:3], ids.get(row[3]), *row[4:]) for row in rows]


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """One row per distinct sequence of first turns, for conversations with ``turns`` (an array of ``role``, ``text``).

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number
    of turns, ``parent_conv_id`` the parent's ``conv_id``, ``n_convs`` the number
    of such conversations, ``n_children`` that of different next turns and
    ``n_leaves`` that of different whole continuations.  ``saved_tokens`` counts the
    code points that the subtree saves when each node's last text is stored once.
    ``ends_sha256`` is the SHA-256 of the ids that end here, ascending, joined by commas.
    """
    spark = conversations.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = staged(_paths(conversations, id_column, turns_column), "conversation-paths")
    rows = paths.count()
    if not rows:
        return spark.createDataFrame([], _NODES)
    splitters = _splitters(paths, rows, shards)
    skeleton = _skeleton(splitters)
    dealt = paths.mapInArrow(_into_shards(splitters), "id long, path binary, lengths array<int>, shard int")
    found = staged(dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("path", "id").drop("shard")
                   .mapInArrow(_finish_shards(skeleton), _FOUND), "conversation-nodes")

    top = spark.createDataFrame(_skeleton_rows(skeleton, found.where("node is not null and ends is null")),
                                "node int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    ends = (found.where("ends is not null").select("node", "conv_id", "last", "ends").repartition(shards, "node")
            .sortWithinPartitions("node", "conv_id", "last").select("node", "ends").mapInArrow(_digest_ends, "node int, ends_sha256 string"))
    columns = [name for name in _FOUND_NAMES[:8]]
    skeleton_nodes = (top.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(*columns))
    # As many rows as the splitters have prefixes.
    parents = F.broadcast(top.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_in_skeleton")))
    others = (found.where("node is null").join(parents, "parent_node", "left")
              .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent_in_skeleton")).select(*columns))
    return others.unionByName(skeleton_nodes)
