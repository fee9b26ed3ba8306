"""Groups of near-duplicate documents by MinHash signatures, found with a multi-index Hamming join.

A signature has one 16-bit code per hash function, and two documents differ in about as many
codes as their shingle sets differ. The signature is cut into chunks. By the pigeonhole
principle, signatures within the distance threshold agree in one chunk but for one code at
most, so each chunk is indexed once for every code that may be wrong, and no pair under the
threshold is missed. The threshold follows from the similarity asked for.

Documents with equal sets are one node from the start. All that share an index key meet in
the group of the key's smallest document, its hub; there, links are confirmed on the full sets.
A large group is compared in blocks of bounded size. Each block holds the hub, and what is
linked to it there needs no further comparison. Only documents that are left over are compared
with the other blocks. So a group of copies costs as much as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.components import connected_components
from ridepulse.llm.text_blocks import TextBlock, mix, shingles, text_slices
from ridepulse.session import work_root

#: Codes in a chunk, one of which may differ.
CHUNK = 5
#: Largest chance that the signatures of a pair exactly at the similarity limit are further apart than the threshold.
MISSED = 1e-4
#: Documents in a block; a task compares two blocks at a time.
BLOCK = 512
#: Groups of more than a block whose sizes are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 100_000
#: Rows of about 40 bytes that are sent to every executor to find the texts of documents left over in large groups.
MOST_CELLS = 500_000
_ROW = np.uint64(0x9E3779B97F4A7C15)


def chunks_for(percent: int) -> int:
    """Chunks that a signature needs: with m chunks, every pair that differs in up to 2m - 1 codes is found."""
    differ = 1 - percent / 100

    def beyond(m: int) -> float:
        n = CHUNK * m
        return sum(comb(n, k) * differ**k * (1 - differ)**(n - k) for k in range(2 * m, n + 1))

    return next((m for m in range(2, 100) if beyond(m) <= MISSED), 100)


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of each row's distinct shingles, by row. A text with fewer words is one shingle as a whole."""
    words = block.words(fold_case=True)
    first, code = shingles(words.row, words.code, width)
    row = words.row[first]
    short = np.flatnonzero(np.bincount(words.row, minlength=block.rows)[words.row] < width)
    if len(short):
        rows, begin = np.unique(words.row[short], return_index=True)
        place = np.arange(len(short)) - np.repeat(begin, np.diff(np.append(begin, len(short))))
        whole = np.add.reduceat(words.code[short] * (np.uint64(3) + np.uint64(2) * place.astype(np.uint64)), begin)
        row, code = np.concatenate([row, rows]), np.concatenate([code, mix(whole + np.uint64(1))])
    _, kept = np.unique(mix(code + row.astype(np.uint64) * _ROW), return_index=True)
    kept = kept[np.argsort(row[kept], kind="stable")]
    return row[kept], code[kept]


def signatures(row: np.ndarray, code: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have shingles and their MinHash signatures of ``size`` 16-bit codes."""
    rows, begin = np.unique(row, return_index=True)
    factors = np.random.default_rng(3).integers(1, 2**63, (size, 2), dtype=np.uint64) | np.uint64(1)
    result = np.empty((len(rows), size), np.uint16)
    for k, (a, b) in enumerate(factors if len(rows) else []):
        result[:, k] = mix(np.minimum.reduceat(code * a + b, begin)) >> np.uint64(48)
    return rows, result


def index_keys(found: np.ndarray) -> np.ndarray:
    """For each signature, a key per chunk and code left out of it."""
    keys = []
    for begin in range(0, found.shape[1], CHUNK):
        for left_out in range(begin, begin + CHUNK):
            key = np.full(len(found), left_out + 1, np.uint64)
            for k in range(begin, begin + CHUNK):
                if k != left_out:
                    key = mix(key * _ROW + found[:, k])
            keys.append(key)
    return np.column_stack(keys).view(np.int64)


def forest_of_links(cell: np.ndarray, texts: pa.Array, width: int, percent: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Pairs of positions that connect all texts linked within their cell, at most one pair per text.

    Also the smallest position that each text is connected to.

    ``cell`` is sorted. Two texts are linked if their shared shingles are ``percent`` % or more of all theirs.
    """
    block = TextBlock(texts)
    row, code = shingle_sets(block, width)
    size = np.bincount(row, minlength=block.rows)
    begin_of_cell = np.searchsorted(cell, cell)
    _, slot, held_by = np.unique(mix(code + begin_of_cell[row].astype(np.uint64) * _ROW), return_inverse=True, return_counts=True)
    shared = held_by[slot] > 1
    row, slot = row[shared], slot[shared]
    holders = row[np.argsort(slot, kind="stable")]
    counts = np.where(held_by > 1, held_by, 0)
    begins = np.cumsum(counts) - counts
    ends = np.searchsorted(row, np.arange(block.rows + 1))
    root = list(range(block.rows))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in np.flatnonzero(np.diff(ends)).tolist():
        own = slot[ends[i]:ends[i + 1]]
        n = counts[own]
        partners = holders[np.arange(n.sum()) + np.repeat(begins[own] - np.cumsum(n) + n, n)]
        low = int(begin_of_cell[i])
        common = np.bincount(partners - low)[:i - low]
        for j in (np.flatnonzero(100 * common >= percent * (size[i] + size[low:i] - common)) + low).tolist():
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, j))
    return links, [find(i) for i in range(block.rows)]


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by ``cell`` into tables that hold all rows of their cells."""
    held: list[pa.RecordBatch] = []
    for part in text_slices(batches, "text"):
        last = part["cell"][-1].as_py()
        if held and held[-1]["cell"][-1].as_py() != last or part["cell"][0].as_py() != last:
            cut = int(np.searchsorted(part["cell"].to_numpy(), last))
            yield pa.Table.from_batches([*held, part.slice(0, cut)])
            held, part = [], part.slice(cut)
        held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``.

    Documents are linked if their sets of ``width``-word shingles, A to Z in lower case, overlap by
    ``percent`` % of their union or more. Texts without words are linked with nothing. ``kept`` marks one
    document of each group, the one with the smallest id. A row without an id is a group of its own
    and kept; rows that share an id share a group.
    """
    work_root(docs.sparkSession)
    size = CHUNK * chunks_for(percent)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            row, code = shingle_sets(TextBlock(part["text"]), width)
            rows, found = signatures(row, code, size)
            sums = np.zeros((2, part.num_rows), np.uint64)
            if len(rows):
                begin = np.searchsorted(row, rows)
                for k in range(2):
                    sums[k, rows] = np.add.reduceat(mix(code + np.uint64(k)), begin)
            codes = [b""] * part.num_rows
            for at, signature in zip(rows.tolist(), found):
                codes[at] = signature.tobytes()
            yield pa.record_batch({
                "id": part["id"], "n_shingles": pa.array(np.bincount(row, minlength=part.num_rows), pa.int64()),
                "set_a": pa.array(sums[0].view(np.int64)), "set_b": pa.array(sums[1].view(np.int64)),
                "signature": pa.array(codes, pa.binary())})

    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                part = batch.slice(a, 4096)
                found = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint16).reshape(part.num_rows, size)
                keys = index_keys(found)
                yield pa.record_batch({"key": pa.array(keys.ravel()),
                                       "member": part["node"].take(pa.array(np.repeat(np.arange(part.num_rows), size)))})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            table = table.combine_chunks()
            if not table.num_rows:
                continue
            member, hub = table["member"].chunk(0), table["hub"].chunk(0)
            pairs, connected = forest_of_links(table["cell"].to_numpy(), table["text"].chunk(0), width, percent)
            links = [member.take(pa.array([p[k] for p in pairs], pa.int32())) for k in (0, 1)]
            yield pa.record_batch([*links, pa.nulls(len(pairs), hub.type)], names=["a", "b", "hub"])
            if hub.null_count < len(hub):  # only large groups name their hub
                cells = table["cell"].to_numpy()
                hubs = np.flatnonzero(pc.fill_null(pc.equal(member, hub), False).to_numpy(zero_copy_only=False))
                settled = {(cells[i], connected[i]) for i in hubs.tolist()}
                left = [i for i in np.flatnonzero(hub.is_valid().to_numpy(zero_copy_only=False)).tolist()
                        if (cells[i], connected[i]) not in settled]
                left = pa.array(left, pa.int32())
                yield pa.record_batch([member.take(left), pa.nulls(len(left), member.type), hub.take(left)], names=["a", "b", "hub"])

    signed = texts.mapInArrow(sign, f"id {kind}, n_shingles long, set_a long, set_b long, signature binary").checkpoint()
    nodes = (signed.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b", "n_shingles")
             .agg(F.min("id").alias("node"), F.min("signature").alias("signature")).checkpoint())
    keys = nodes.mapInArrow(enumerate_keys, f"key long, member {kind}")
    hubs = (keys.groupBy(F.col("key").alias("_key")).agg(F.min("member").alias("hub"), F.max("member").alias("other"))
            .where("hub < other").select("_key", "hub"))
    members = keys.join(hubs, F.col("key") == F.col("_key")).select("hub", "member").distinct().checkpoint()
    large = (members.groupBy(F.col("hub").alias("_hub")).agg(F.ceil(F.count("*") / BLOCK).alias("_blocks"))
             .where("_blocks > 1").checkpoint())
    if large.count() <= MOST_BROADCAST:
        large = F.broadcast(large)

    def compare(cells: DataFrame) -> DataFrame:
        """Links within cells, columns ``a`` and ``b``; and without ``b``, members that are not linked to their ``hub``."""
        return (cells.join(texts, F.col("member") == F.col("id")).select("cell", "member", "hub", "text")
                .repartition("cell").sortWithinPartitions("cell").mapInArrow(link, f"a {kind}, b {kind}, hub {kind}").checkpoint())

    blocks, block = F.coalesce("_blocks", F.lit(1)), F.pmod(F.xxhash64("member"), F.coalesce("_blocks", F.lit(1)))
    everywhere = F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)
    placed = members.join(large, F.col("hub") == F.col("_hub"), "left")
    found = compare(placed.select(
        "member", F.col("_hub").alias("hub"), F.explode(F.when(F.col("member") == F.col("hub"), everywhere).otherwise(F.array(block.cast("long")))).alias("block"),
        F.col("hub").alias("group")).select("member", "hub", F.xxhash64("group", "block").alias("cell")))
    links = found.where("b is not null").select("a", "b")
    left = found.where("b is null").select(F.col("hub").alias("_left_hub"), F.col("a").alias("_left")).distinct()
    if not left.isEmpty():
        left_blocks = left.groupBy("_left_hub").agg(F.ceil(F.count("*") / BLOCK).alias("_left_blocks"))
        groups = placed.join(left_blocks, F.col("hub") == F.col("_left_hub")).drop("_left_hub")
        each = F.sequence(F.lit(0).cast("long"), F.col("_left_blocks").cast("long") - 1)
        own_left = F.pmod(F.xxhash64("member", F.lit(1)), F.col("_left_blocks")).cast("long")
        with_left = groups.select("member", "hub", block.cast("long").alias("block"), F.explode(each).alias("other"))
        lefts = (groups.join(left, (F.col("hub") == F.col("_left_hub")) & (F.col("member") == F.col("_left")))
                 .select("member", "hub", F.explode(everywhere).alias("block"), own_left.alias("other")))
        cells = with_left.unionByName(lefts).select("member", F.lit(None).cast(kind).alias("hub"),
                                                    F.xxhash64("hub", "block", "other").alias("cell")).distinct().checkpoint()
        if cells.count() <= MOST_CELLS:  # saves shuffling all texts once more
            cells = F.broadcast(cells)
        links = links.unionByName(compare(cells).select("a", "b"))
    components = connected_components(links)
    grouped = (nodes.join(components, nodes.node == components.node, "left")
              .select(F.col("set_a").alias("_a"), F.col("set_b").alias("_b"), F.col("n_shingles").alias("_n"),
                      F.coalesce("component", nodes.node).alias("component")))
    same_set = (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")) & (F.col("n_shingles") == F.col("_n"))
    return (signed.join(grouped, same_set & F.col("id").isNotNull(), "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
