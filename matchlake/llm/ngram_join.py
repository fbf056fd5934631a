"""Near-duplicate classes of documents: a Jaccard join on word shingles with signature trees.

1. Every text becomes the set of its distinct 5-word shingles. Texts with
   equal sets are folded into one.
2. Sets that may be similar are brought together by banded min-hashes:
   32 bands of 4. At the least linked similarity, 0.8, a pair shares no band
   with probability (1 - 0.8^4)^32 = 5e-8. Sets that share bands, directly or
   through others, form a cell; no true link leaves its cell.
3. Each cell is joined exactly. Its sets hang in a signature tree whose nodes
   hold the OR of their sets' token bitmaps and the range of set sizes. Two
   copies of the tree are walked against each other: a pair of nodes is
   dropped when no sets below can overlap enough, or when all sets below are
   already in one class. Pairs of sets that remain are compared token by token.

Small cells share a task; a cell too large for one is cut into blocks and each
pair of blocks is a task, so no task holds more than two blocks of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.lineage import cut_lineage
from matchlake.llm.links import components
from matchlake.llm.text_arrays import mix, multipliers, shingle_sets, text_chunks
from matchlake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 32, 4
#: Shingles handled by one task: small cells together, and one block of a large cell.
PACK_SHINGLES, BLOCK_SHINGLES = 1_000_000, 4_000_000

_FANOUT = 8
_BITS = 4096
_SIGNED = pa.int64()


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each non-empty set."""
    tokens = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for i, m in enumerate(multipliers(BANDS * BAND_ROWS, seed=7001)):
        band = i // BAND_ROWS
        keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(tokens * m, first) + np.uint64(i))
    return keys


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set digest and band keys of every text."""
    salt = multipliers(2, seed=42)
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            sets = shingle_sets(texts, SHINGLE_WORDS)
            filled = [s for s in sets if len(s)]
            keys = iter(_band_keys(filled).view(np.int64) if filled else ())
            digests = np.array([[mix(s * m).sum(dtype=np.uint64) for m in salt] for s in sets],
                               np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(texts.first, len(texts)).cast(_SIGNED),
                pa.array([len(s) for s in sets], _SIGNED),
                pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(_SIGNED)),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


class SignatureTree:
    """Sets in order of size, grouped by eights level upon level."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        size = np.array([len(s) for s in sets])
        marks = np.zeros((len(sets), _BITS), bool)
        marks[np.repeat(np.arange(len(sets)), size), np.concatenate(sets) >> np.uint64(52)] = True
        bits = np.packbits(marks, axis=1).view(np.uint64)
        # Tokens of a set beyond one for each of its bits.
        hidden = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, size, size, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bits), _FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below nodes ``a`` and ``b`` could overlap enough for a link."""
        bits, low, high, hidden = self.levels[level]
        common = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
        most = np.minimum(common + np.minimum(hidden[a], hidden[b]), np.minimum(high[a], high[b]))
        return (100 + SIMILARITY_PERCENT) * most >= SIMILARITY_PERCENT * (low[a] + low[b])


def link_sets(sets: list[np.ndarray], side: np.ndarray) -> np.ndarray:
    """A class number for each non-empty sorted set; linked sets, directly or not, share it.

    Only sets of different ``side`` are compared, unless all have the same.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, side = [sets[i] for i in order], side[order]
    tree, parent = SignatureTree(sets), np.arange(len(sets))
    across = len(np.unique(side)) > 1

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def labels() -> list[tuple[np.ndarray, np.ndarray]]:
        """Smallest and largest class below each node, by level."""
        nonlocal parent
        while (parent != parent[parent]).any():
            parent = parent[parent]
        out = [(parent, parent)]
        for bits, *_ in tree.levels[:-1]:
            at = np.arange(0, len(bits), _FANOUT)
            out.append((np.minimum.reduceat(out[-1][0], at), np.maximum.reduceat(out[-1][1], at)))
        return out

    classes = labels()
    todo = [(len(tree.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        low, high = classes[level]
        open_ = (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])) & tree.may_link(level, a, b)
        a, b = a[open_], b[open_]
        if level:
            step = np.arange(_FANOUT)
            a, b = (x.ravel() for x in np.broadcast_arrays((a[:, None] * _FANOUT + step)[:, :, None],
                                                           (b[:, None] * _FANOUT + step)[:, None, :]))
            real = (a <= b if level > 1 else a < b) & (b < len(tree.levels[level - 1][0]))
            a, b = a[real], b[real]
            todo += [(level - 1, a[i: i + 256], b[i: i + 256]) for i in range(0, len(a), 256)]
            continue
        changed = False
        for i, j in zip(a.tolist(), b.tolist()):
            if across and side[i] == side[j] or (p := top(i)) == (q := top(j)):
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= SIMILARITY_PERCENT * (len(sets[i]) + len(sets[j]) - shared):
                parent[max(p, q)] = min(p, q)
                changed = True
        if changed:
            classes = labels()
    out = np.empty(len(sets), np.int64)
    out[order] = classes[0][0]
    return out


def _join_cells(group: pa.Table) -> pa.Table:
    """Links of the cells in one task: each document with the smallest id of its class."""
    group = group.combine_chunks()
    ids, cells = (group.column(c).to_numpy() for c in ("doc_id", "cell"))
    side = group.column("block").to_numpy()
    sets = [s for texts in text_chunks(group.column("text")) for s in shingle_sets(texts, SHINGLE_WORDS)]
    order = np.argsort(cells, kind="stable")
    node, root = [], []
    for rows in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
        rows = rows[[len(sets[r]) > 0 for r in rows]]
        if len(rows) < 2:
            continue
        _, kind = np.unique(link_sets([sets[r] for r in rows], side[rows]), return_inverse=True)
        least = np.full(kind.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, kind, ids[rows])
        node.append(ids[rows])
        root.append(least[kind])
    return pa.table({"node": pa.array(np.concatenate(node) if node else [], _SIGNED),
                     "root": pa.array(np.concatenate(root) if root else [], _SIGNED)})


def _tasks(members: DataFrame) -> DataFrame:
    """Where each candidate is compared: ``doc_id``, ``cell``, ``block`` and the task's key."""
    cells = members.groupBy("cell").agg(F.sum("n_shingles").alias("total"))
    packs = 1 + (cells.where(F.col("total") <= BLOCK_SHINGLES).agg(F.sum("total")).first()[0] or 0) // PACK_SHINGLES
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    placed = members.join(cells, "cell").select(
        "doc_id", "cell", blocks.alias("blocks"), F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    large = F.col("blocks") > 1
    return placed.select("*", other).select(
        "doc_id", "cell", "block", large.alias("large"),
        F.when(large, F.col("cell")).otherwise(F.pmod(F.xxhash64("cell"), F.lit(packs))).alias("place"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Documents link when their sets of lower-cased 5-word shingles have
    a Jaccard similarity of at least 0.8; ``component_id`` is the smallest id
    reachable by links. A text of fewer words is one shingle. A NULL or blank
    text has no shingles and stays alone. Rows that repeat an id are returned as
    often, and count as one document in links. A row with a NULL id links
    nothing; it gets the component of an equal text, or NULL.
    """
    described = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        _describe, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    digest = ["n_shingles", "set_a", "set_b"]
    distinct = cut_lineage(described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*digest).agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")))

    bands = distinct.select("first_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("first_id").alias("leader"), F.max("first_id").alias("last"))
    near = bands.join(shared.where("leader < last").drop("last"), "band")
    cells = components(near.where("first_id != leader"), "first_id", "leader")
    members = cells.union(cells.select("root", "root").distinct()).toDF("doc_id", "cell").join(
        distinct.groupBy(F.col("first_id").alias("doc_id")).agg(F.sum("n_shingles").alias("n_shingles")), "doc_id")

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(_tasks(members), "doc_id")
    links = found.groupBy("large", "place", "low", "high").applyInArrow(_join_cells, "node long, root long")
    roots = components(links, "node", "root")

    classes = distinct.join(roots, distinct.first_id == roots.node, "left").select(
        *digest, F.coalesce("root", "first_id").alias("component_id"))
    return described.drop("bands").join(classes, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id")))
        .alias("component_id"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The row with the smallest id of every near-duplicate class, all columns unchanged.

    Of rows that repeat an id one stays. Rows without an id have no place in an
    order of ids and stay as they are.
    """
    classes = near_duplicate_classes(docs.where("doc_id IS NOT NULL"))
    first = classes.where("doc_id = component_id").select(F.col("doc_id").alias("_first_id"))
    kept = docs.join(first, docs.doc_id == first._first_id, "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
