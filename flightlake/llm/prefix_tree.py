"""Tree of the beginnings that conversations share.

Every distinct sequence of first turns is a node, down from a root without turns. Conversations are
sorted by their turns, so those that share a beginning stand together, and the number of turns that
neighbours share says where they part. Each task joins neighbours by union-find, deepest shared
beginning first: every merge makes a branching node, and the turns between two merges are a chain
of nodes with the same members. Nodes that may go on in a neighbouring partition are contracted to
sums and merged by Spark, so a beginning shared by any number of conversations is no bottleneck.

Turns with equal role and text are equal; they are compared by their MD5 digests. A null role or
text is empty. Turns with equal number are ordered by their digest, and those without one come first.
Rows without ``conv_id`` belong to no conversation and are left out. An empty table gives no
nodes. Only the digests of a conversation, 16 bytes a turn, must fit in one row, not its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGEST = 16
NO_ENDS = hashlib.sha256().hexdigest()
NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, open_key string, parent_key string, part int, ends string")
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) with the digest and text length of each turn, in order, from rows of single turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("size"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size")))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns.alias("turns"))


@dataclass
class _Group:
    """Neighbouring conversations that share their first ``depth`` turns."""

    first: int
    depth: int
    rows: int
    conv_id: int
    leaves: int
    saved: int = 0  # text lengths of the turns that each conversation shares with the one before
    children: int = 0
    below: list[int] = field(default_factory=list)  # chains that hang from the node at ``depth``


def _shared(a: bytes, b: bytes) -> int:
    """First turns that two conversations have in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // DIGEST
    return next(k for k in range(0, n, DIGEST) if a[k : k + DIGEST] != b[k : k + DIGEST]) // DIGEST


def forest(ids: list[int], paths: list[bytes], sizes: list[list[int]], before: int, after: int, part: int) -> Iterator[tuple]:
    """The nodes of one sorted partition, as rows of ``NODE_SCHEMA``.

    ``before`` and ``after`` are the turns its first and last conversation share with their
    neighbours outside, -1 where there is none. Nodes that reach over such a border are partial:
    they have an ``open_key``, and their numbers add up over the partitions.
    """
    n = len(ids)
    lengths = [len(p) // DIGEST for p in paths]
    texts = [[0, *accumulate(s)] for s in sizes]
    edges = [_shared(a, b) for a, b in zip(paths, paths[1:], strict=False)]
    # a conversation ends a branch if the next one does not begin with all its turns
    groups = [_Group(k, lengths[k], 1, ids[k], int(d < lengths[k])) for k, d in enumerate([*edges, after])]
    leader = list(range(n))
    chains: list[tuple[_Group, int]] = []  # a closed group, and its highest depth
    parents: list[_Group | None] = []

    def find(k: int) -> int:
        while leader[k] != k:
            leader[k] = k = leader[leader[k]]
        return k

    def lifted(k: int, depth: int) -> _Group:
        """The group of ``k`` up to ``depth``; its deeper nodes are closed and hang from the node there."""
        group = groups[k]
        if group.depth > depth:
            for chain in group.below:
                parents[chain] = group
            group.below = []
            chains.append((group, depth + 1))
            parents.append(None)
            groups[k] = _Group(group.first, depth, group.rows, group.conv_id, group.leaves, group.saved, 1, [len(chains) - 1])
        return groups[k]

    for k in sorted(range(n - 1), key=edges.__getitem__, reverse=True):
        a, b = find(k), find(k + 1)
        one, two = lifted(a, edges[k]), lifted(b, edges[k])
        if len(one.below) < len(two.below):
            one.below, two.below = two.below, one.below
        one.below += two.below
        one.rows += two.rows
        one.leaves += two.leaves
        one.children += two.children
        one.saved += two.saved + texts[k][edges[k]]
        one.conv_id = min(one.conv_id, two.conv_id)
        leader[b] = a
    lifted(find(0), -1)

    def reach(group: _Group) -> tuple[int, int]:
        """Depths down to which the nodes of a group go on before and after this partition."""
        return before if group.first == 0 else -1, after if group.first + group.rows == n else -1

    for (group, top), parent in zip(chains, parents, strict=True):
        path, text = paths[group.first], texts[group.first]
        left, right = reach(group)
        end = group.first
        while end < group.first + group.rows and lengths[end] == group.depth:
            end += 1
        for depth in range(top, group.depth + 1):
            ends = ",".join(map(str, ids[group.first : end])) if depth == group.depth else ""
            children = group.children if depth == group.depth else 1
            above = text[max(depth - 1, 0)]
            saved = group.saved - (group.rows - 1) * above
            if depth <= left:
                saved += text[left] - above
                children -= depth < left  # that child began in an earlier partition
            up = parent if depth == top else group
            up_key = _key(path, depth - 1) if up and depth - 1 <= max(reach(up)) else None
            key = _key(path, depth) if depth <= max(left, right) else None
            yield (group.conv_id, depth, up.conv_id if up and not up_key else None, group.rows, children,
                   group.leaves, saved, None if key else hashlib.sha256(ends.encode()).hexdigest(),
                   key, up_key, part, ends if key else None)


def _key(path: bytes, depth: int) -> str:
    return f"{depth}:{hashlib.md5(path[: depth * DIGEST]).hexdigest()}"


def _shared_turns(a: str, b: str) -> Column:
    """First turns that two paths have in common, -1 if one is absent."""
    n = F.floor(F.least(F.length(a), F.length(b)) / DIGEST).cast("int")
    same = F.transform(F.sequence(F.lit(1), n), lambda k: F.substring(a, (k - 1) * DIGEST + 1, F.lit(DIGEST))
                       == F.substring(b, (k - 1) * DIGEST + 1, F.lit(DIGEST)))
    differs = F.array_position(same, False).cast("int")
    absent = F.col(a).isNull() | F.col(b).isNull()
    return F.when(absent, -1).when(n == 0, 0).when(differs > 0, differs - 1).otherwise(n)


def _sorted_paths(conversations: DataFrame) -> DataFrame:
    """Conversations sorted by their turns, with the turns shared over the borders of each partition."""
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    rows = (conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["size"]).alias("sizes"))
            .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .withColumn("part", F.spark_partition_id()).checkpoint())
    order = Window.orderBy("part")  # one row per partition
    borders = (rows.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .withColumn("left", F.lag("last").over(order)).withColumn("right", F.lead("first").over(order))
               .select("part", _shared_turns("left", "first").alias("before"), _shared_turns("last", "right").alias("after")))
    return rows.join(F.broadcast(borders), "part")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per node from (conv_id, turns) as ``conversation_turns`` gives them.

    Returns conv_id (smallest member), depth, parent_conv_id (null at the root), n_convs (members),
    n_children, n_leaves (nodes without children in the subtree), saved_tokens (text lengths that
    storing each node once saves in the subtree) and ends_sha256 (digest of the comma-joined ids
    of members without further turns).
    """

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pylist([])])
        if not held.num_rows:
            return
        part, before, after = (held[c][0].as_py() for c in ("part", "before", "after"))
        rows: list[tuple] = []
        for row in forest(held["conv_id"].to_pylist(), held["path"].to_pylist(), held["sizes"].to_pylist(), before, after, part):
            rows.append(row)
            if len(rows) == 50_000:
                yield _node_batch(rows)
                rows = []
        yield _node_batch(rows)

    nodes = _sorted_paths(conversations).mapInArrow(of_partition, NODE_SCHEMA).checkpoint()
    partial = nodes.where("open_key IS NOT NULL")
    merged = partial.groupBy("open_key").agg(
        F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    merged = merged.join(_joined_digests(partial), "open_key", "left").withColumns({
        "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS)), "parent_conv_id": F.lit(None).cast("long")})
    columns = [*RESULT, "parent_key"]
    every = nodes.where("open_key IS NULL").select(columns).union(merged.select(columns))
    parents = merged.select(F.col("open_key").alias("parent_key"), F.col("conv_id").alias("parent"))
    hanging = (every.where("parent_key IS NOT NULL").join(parents, "parent_key")
               .withColumn("parent_conv_id", F.col("parent")))
    return every.where("parent_key IS NULL").select(*RESULT).union(hanging.select(*RESULT))


def _node_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in NODE_SCHEMA.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    kinds = [types[f.split()[1]] for f in NODE_SCHEMA.split(", ")]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _joined_digests(partial: DataFrame) -> DataFrame:
    """SHA-256 of each open node's ids, read piece by piece in the order of the partitions."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for k, ends in zip(batch["open_key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                if k == key:
                    digest.update(b",")
                else:
                    if key:
                        done.append((key, digest.hexdigest()))
                    key, digest = k, hashlib.sha256()
                digest.update(ends.encode())
            yield pa.record_batch([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["open_key", "ends_sha256"])
        if key:
            yield pa.record_batch([[key], [digest.hexdigest()]], ["open_key", "ends_sha256"])

    return (partial.where("ends <> ''").select("open_key", "part", "ends").repartition("open_key")
            .sortWithinPartitions("open_key", "part").mapInArrow(of_batches, "open_key string, ends_sha256 string"))
