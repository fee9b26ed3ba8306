"""The prefix tree of all conversations: which openings they share, and what sharing them saves.

Conversations are sorted by the digests of their turns and dealt over tasks by range, so every batch of
rows is one contiguous shard of the tree, however many conversations begin alike or are copies. A shard is
packed into a double-array trie; only nodes on its first and last path can occur in other shards, and these
few are merged afterwards. All measures of a node are sums or minima over shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import work_root

WORDS = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, key binary, parent_key binary, first_end long, ends string")


def gather_turns(turns: DataFrame, *keep: str) -> DataFrame:
    """One row per ``conv_id`` (and ``keep``) with its ``turns``, an array of role and text in order of ``turn``.

    Turns without a number come first, turns with equal numbers in order of role and text. NULL roles and
    texts become empty; rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id", *keep)
            .agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns")))


class DoubleArray:
    """A trie in two arrays: child ``code`` of the node in slot s lies in slot BASE[s] + code, and CHECK there is s."""

    def __init__(self, slots: int):
        self.base = np.zeros(slots, np.int64)
        self.check = np.full(slots, -1, np.int64)
        self.check[0] = 0  # the root
        self.low = 1  # all slots below are taken

    def _grow(self, slots: int) -> None:
        if slots > len(self.check):
            more = max(slots, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, np.int64)))

    def _first_fit(self, steps: np.ndarray) -> int:
        """The first slot that is free together with those ``steps`` further on."""
        at, width = self.low, 256
        while True:
            self._grow(at + width + int(steps[-1]) + 1)
            fits = at + np.flatnonzero(self.check[at:at + width] < 0)
            for step in steps[1:]:
                if not len(fits):
                    break
                fits = fits[self.check[fits + step] < 0]
            if len(fits):
                return int(fits[0])
            at, width = at + width, 2 * width

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        width = 2 * count + 64
        while True:
            self._grow(self.low + width)
            free = self.low + np.flatnonzero(self.check[self.low:self.low + width] < 0)
            if len(free) >= count:
                return free[:count]
            width *= 2

    def add(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Add children, sorted by parent, whose parents have none yet; returns their slots."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        slots = np.empty(len(parents), np.int64)
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            steps = np.sort(codes[start:start + size])
            base = self._first_fit(steps - steps[0]) - int(steps[0])
            slots[start:start + size] = base + codes[start:start + size]
            self.check[slots[start:start + size]] = parents[start]
        single = starts[sizes == 1]
        if len(single):  # an only child can lie anywhere, so these fill the gaps from the first one on
            slots[single] = free = self._free(len(single))
            self.check[free] = parents[single]
            self.low = int(free[-1]) + 1
        self.base[parents] = slots - codes
        return slots

    def child(self, slots: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The slots of existing children, -1 where there is none."""
        found = self.base[slots] + codes
        inside = (found > 0) & (found < len(self.check))
        return np.where(inside & (self.check[np.where(inside, found, 0)] == slots), found, -1)


def dense_ids(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Numbers from 0 for distinct turns, those that occur nearer the root first, so that siblings lie close."""
    order = np.argsort(depth, kind="stable")
    _, first, inverse = np.unique(turns[order], return_index=True, return_inverse=True)
    ids = np.empty(len(turns), np.int64)
    ids[order] = np.argsort(np.argsort(first))[inverse.ravel()]
    return ids


def common_length(a: list[bytes], b: list[bytes]) -> int:
    """How many leading turns two conversations share."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def prefix_keys(path: list[bytes]) -> list[bytes]:
    """A digest of every prefix of a conversation, the empty one included."""
    running, keys = hashlib.md5(), [hashlib.md5().digest()]
    for turn in path:
        running.update(turn)
        keys.append(running.copy().digest())
    return keys


def shard_nodes(batch: pa.RecordBatch, before: list[bytes] | None) -> pa.RecordBatch:
    """The nodes of one shard: conversations sorted by path; ``before`` is the path just before the first one.

    Nodes that ``before`` also has are counted there already, and so is its last node as a leaf. Nodes of
    the first and the last path get a ``key``, since other shards may have them; the rest are complete.
    """
    paths, conv = batch["path"], batch["conv_id"].to_numpy()
    sizes = pc.list_value_length(paths).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    turns = np.frombuffer(b"".join(paths.flatten().to_pylist()), "S16")
    codes = dense_ids(turns, np.arange(len(turns)) - np.repeat(starts, sizes))
    words = batch["words"].flatten().to_numpy()
    first, last = paths[0].as_py(), paths[-1].as_py()
    known = -1 if before is None else common_length(before, first)

    trie, slot = DoubleArray(len(turns) + 256), np.zeros(len(conv), np.int64)
    levels = [(np.zeros(1, np.int64), np.array([len(conv)]), conv.min(keepdims=True), np.zeros(1, np.int64))]
    for depth in range(int(sizes.max())):
        rows = np.flatnonzero(sizes > depth)
        code = codes[starts[rows] + depth]
        # Conversations with a common prefix lie side by side.
        heads = np.flatnonzero(np.append(True, (slot[rows[1:]] != slot[rows[:-1]]) | (code[1:] != code[:-1])))
        members = np.diff(np.append(heads, len(rows)))
        child = trie.add(slot[rows[heads]], code[heads])
        levels.append((child, members, np.minimum.reduceat(conv[rows], heads), words[starts[rows[heads]] + depth]))
        slot[rows] = np.repeat(child, members)

    total = len(trie.check)
    n_children, n_leaves, saved, smallest = (np.zeros(total, np.int64) for _ in range(4))
    childless = np.ones(total, bool)
    for nodes, *_ in levels[1:]:
        childless[trie.check[nodes]] = False
    for depth in range(len(levels) - 1, -1, -1):
        nodes, members, least, spoken = levels[depth]
        fresh = np.ones(len(nodes), np.int64)
        fresh[0] = depth > known
        smallest[nodes] = least
        n_leaves[nodes] += childless[nodes]
        if before is not None and depth == known == len(before):
            n_leaves[nodes[0]] -= 1
        saved[nodes] += (members - fresh) * spoken
        if depth:
            parents = trie.check[nodes]
            for measure, value in ((n_children, fresh), (n_leaves, n_leaves[nodes]), (saved, saved[nodes])):
                np.add.at(measure, parents, value)

    nodes, members = (np.concatenate([level[i] for level in levels]) for i in (0, 1))
    depths = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
    keys: dict[int, bytes] = {}
    for row, path in ((0, first), (-1, last)):
        at, start = 0, int(starts[row])
        for key, code in zip(prefix_keys(path), [*codes[start:start + len(path)], None]):
            keys[at] = key
            if code is not None:
                at = int(trie.child(np.array([at]), np.array([code]))[0])
    ends: dict[int, str] = {}
    cuts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(conv)]):
        ends[int(slot[a])] = ",".join(map(str, conv[a:b].tolist()))
    parents = np.where(depths > 0, trie.check[nodes], -1).tolist()
    slots = nodes.tolist()
    shared = [keys.get(s) for s in slots]
    above = [keys.get(p) for p in parents]
    own_ends = [None if k else hashlib.sha256(ends.get(s, "").encode()).hexdigest() for s, k in zip(slots, shared)]
    open_ends = [ends.get(s) if k else None for s, k in zip(slots, shared)]
    return pa.record_batch({
        "conv_id": smallest[nodes], "depth": depths.astype(np.int64),
        "parent_conv_id": pa.array([None if p < 0 or k else int(smallest[p]) for p, k in zip(parents, above)], pa.int64()),
        "n_convs": members.astype(np.int64), "n_children": n_children[nodes], "n_leaves": n_leaves[nodes],
        "saved_tokens": saved[nodes], "ends_sha256": pa.array(own_ends, pa.string()),
        "key": pa.array(shared, pa.binary()), "parent_key": pa.array(above, pa.binary()),
        "first_end": pa.array([None if e is None else int(e.partition(",")[0]) for e in open_ends], pa.int64()),
        "ends": pa.array(open_ends, pa.string())})


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per key over its comma-joined ``ends``, which arrive in order of the keys."""
    key, running = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for k, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if k == key:
                running.update(b",")
            else:
                if running:
                    done.append((key, running.hexdigest()))
                key, running = k, hashlib.sha256()
            running.update(ends.encode())
        yield pa.record_batch({"end_key": pa.array([k for k, _ in done], pa.binary()),
                               "joined": pa.array([d for _, d in done], pa.string())})
    if running:
        yield pa.record_batch({"end_key": pa.array([key], pa.binary()), "joined": pa.array([running.hexdigest()])})


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of leading turns, from the empty one (depth 0) on.

    ``conversations`` has one row per conversation: ``conv_id`` and ``turns``, an array of role and text without
    NULLs (see ``gather_turns``); further columns are ignored. A node's members are the conversations that begin
    with it. Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, that of the node one turn
    shorter; ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes in its subtree, itself included;
    ``saved_tokens``, the words that need not be processed again if every node of the subtree is processed once;
    ``ends_sha256`` over the ascending, comma-joined ids of the conversations that end here.

    No conversations give no nodes; conversations without turns end at the root. The turn digests of one
    conversation (about 30 bytes a turn) have to fit in a task's memory; its copies and its siblings need not.
    """
    work_root(conversations.sparkSession)
    digest = lambda t: F.unhex(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    coded = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.transform("turns", digest).alias("path"),
                                 F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORDS)).cast("long")).alias("words"))
    ordered = (coded.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    before: dict[int, list[bytes]] = {}
    latest = None
    borders = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    for row in sorted(borders.select("part", "last").collect()):  # one path per partition
        before[row.part], latest = latest, [bytes(t) for t in row.last]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, started = None, False
        for batch in batches:
            if batch.num_rows:
                path, started = path if started else before[batch["part"][0].as_py()], True
                yield shard_nodes(batch, path)
                path = batch["path"][-1].as_py()

    nodes = ordered.mapInArrow(build, NODES).checkpoint()
    measures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = (nodes.where(F.col("ends").isNotNull()).select("key", "first_end", "ends").repartition("key")
            .sortWithinPartitions("key", "first_end").select("key", "ends").mapInArrow(joined_digests, "end_key binary, joined string"))
    shared = (nodes.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
                   *[F.sum(m).alias(m) for m in measures])
              .join(ends, F.col("key") == F.col("end_key"), "left")
              .withColumn("ends_sha256", F.coalesce("joined", F.lit(NO_ENDS))).checkpoint())
    columns = ["conv_id", "depth", *measures, "ends_sha256"]
    inner = nodes.where(F.col("key").isNull())
    below = inner.where(F.col("parent_key").isNotNull()).select(*columns, "parent_key").unionByName(shared.select(*columns, "parent_key"))
    parents = shared.select(F.col("key").alias("_key"), F.col("conv_id").alias("parent_conv_id"))
    return (below.join(parents, F.col("parent_key") == F.col("_key"), "left")
            .unionByName(inner.where(F.col("parent_key").isNull()), allowMissingColumns=True)
            .select("conv_id", "depth", "parent_conv_id", *measures, "ends_sha256"))
