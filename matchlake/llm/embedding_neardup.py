"""Near-duplicate vectors by binary codes of random rotations.

A vector is turned by several random rotations and only the signs are kept, with
one correction factor: the inner product of the turned vector and its signs.

- Signs decide who is compared. Runs of them are the keys of hash tables; two
  vectors meet if they share a cell in any table. Cells get smaller and tables
  more as the input grows, so that a linked pair is missed at most once in 100,000.
- Within a cell the signs of one vector and the turned values of the other,
  over the correction factor, estimate the inner product without bias. Only
  pairs whose confidence bound reaches the threshold are computed exactly.

Equal vectors are folded into one first. Small cells share a task; a cell too
large for one is cut into blocks, and each pair of blocks is a task.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.lineage import cut_lineage
from matchlake.llm.links import components
from matchlake.sources.tables import read_table

SIMILARITY = 0.98
MISSED = 1e-5
#: Rows of a cell on average, of a task made of small cells, and of a block of a large cell.
_CELL_ROWS, _PACK_ROWS, _BLOCK_ROWS = 8, 20_000, 4096
#: Standard errors that the confidence bound allows.
_ERRORS = 5.0


def table_plan(rows: int, similarity: float = SIMILARITY) -> tuple[int, int]:
    """Signs in a key and number of tables for ``rows`` vectors that could all be compared."""
    signs = min(60, max(4, math.ceil(math.log2(max(1, rows / _CELL_ROWS)))))
    same = (1 - math.acos(similarity) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log(1 - same))


@cache
def _rotations(size: int, signs: int) -> np.ndarray:
    """As many random rotations of ``size`` dimensions, side by side, as give ``signs`` signs."""
    random = np.random.default_rng(20_000 + size)
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(max(3, -(-signs // size)))]
    return np.hstack(turns)


def _turned(units: np.ndarray, signs: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Turned vectors and their table keys."""
    turned = units @ _rotations(units.shape[1], signs * tables)
    bits = (turned[:, : signs * tables] > 0).reshape(len(units), tables, signs)
    return turned, (bits @ (1 << np.arange(signs, dtype=np.int64))).astype(np.int64)


def _units(column: pa.ListArray, size: int) -> np.ndarray:
    values = np.array(column.flatten(), np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def close_pairs(units: np.ndarray, turned: np.ndarray, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``i < j`` of unit vectors with a cosine of at least ``similarity``."""
    width = turned.shape[1]
    times = width / units.shape[1]  # each rotation keeps the length, so together they stretch it
    signs = np.sign(turned) / math.sqrt(width * times)
    factor = (signs * turned).sum(axis=1)
    estimate = signs @ turned.T / factor[:, None]
    error = np.sqrt((1 - np.minimum(factor, 1) ** 2) / (width - 1)) / factor
    i, j = np.nonzero(np.triu(estimate + _ERRORS * error[:, None] >= similarity, 1))
    exact = np.einsum("ij,ij->i", units[i], units[j])
    return i[exact >= similarity], j[exact >= similarity]


def _compare_cells(signs: int, tables: int):
    def compare(group: pa.Table) -> pa.Table:
        """For each vector of the task the links found first in its cell, and the smallest id tied to it there."""
        group = group.combine_chunks()
        ids, copies, table, cell, side, size = (
            group.column(c).to_numpy() for c in ("first_id", "copies", "table", "cell", "block", "size"))
        group_no = np.unique(np.column_stack([table, cell]), axis=0, return_inverse=True)[1].ravel()
        order = np.argsort(group_no, kind="stable")
        out: list[tuple[np.ndarray, ...]] = []
        for rows in np.split(order, np.flatnonzero(np.diff(group_no[order])) + 1):
            if len(rows) < 2:
                continue
            units = _units(group.column("embedding").take(pa.array(rows)).combine_chunks(), int(size[rows[0]]))
            turned, keys = _turned(units, signs, tables)
            i, j = close_pairs(units, turned)
            # A pair counts in the first table it shares, and between two blocks only across them.
            new = (keys[i] == keys[j]).argmax(axis=1) == table[rows[0]]
            if group.column("low")[int(rows[0])] != group.column("high")[int(rows[0])]:
                new &= side[rows][i] != side[rows][j]
            i, j = i[new], j[new]
            if not len(i):
                continue
            links = np.bincount(i, copies[rows][j], len(rows)) + np.bincount(j, copies[rows][i], len(rows))
            root = ids[rows].copy()
            while True:
                least = np.minimum(root[i], root[j])
                if (least == root[i]).all() and (least == root[j]).all():
                    break
                np.minimum.at(root, i, least)
                np.minimum.at(root, j, least)
            tied = links > 0
            out.append((ids[rows][tied], links[tied].astype(np.int64), root[tied]))
        columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("first_id", "links", "root"), map(pa.array, columns))))

    return compare


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` needs ``vec_id`` (an integer), ``embedding`` and ``label``; other
    columns are ignored. Vectors of the same label and length link from a cosine
    of 0.98. NULL labels and vectors that are NULL, empty, zero or hold a NULL
    or non-finite value link with nothing. ``n_links`` counts linked rows besides
    the row itself, ``component_id`` is the smallest id reachable, and ``kept``
    marks the rows that have it.
    """
    sound = F.coalesce(
        F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
            "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    keys = ["label", "embedding"]
    distinct = cut_lineage(rows.where(sound).groupBy(*keys).agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    largest = distinct.groupBy("label", F.size("embedding")).count().agg(F.max("count")).first()[0] or 0
    signs, tables = table_plan(largest)

    def add_keys(batches):
        for batch in batches:
            sizes = np.array(batch.column("size"))
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                _, found = _turned(_units(part.column("embedding"), int(size)), signs, tables)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(found), pa.list_(pa.int64()))],
                                                 [*part.schema.names, "keys"])

    sized = distinct.select("first_id", "copies", F.xxhash64("label").alias("kind"), F.size("embedding").alias("size"),
                            F.col("embedding").cast("array<double>").alias("embedding"))
    keyed = sized.mapInArrow(add_keys, "first_id long, copies long, kind long, size int, embedding array<double>, keys array<long>")
    placed = keyed.select("first_id", "copies", "size", "embedding", "kind", F.posexplode("keys").alias("table", "key")) \
        .withColumn("cell", F.xxhash64("kind", "size", "key")).drop("kind", "key")
    cells = placed.groupBy("table", "cell").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / _BLOCK_ROWS).cast("int")
    packs = 1 + largest * tables // _PACK_ROWS
    tasks = placed.join(cells, ["table", "cell"]).select(
        "*", blocks.alias("blocks"), F.pmod(F.xxhash64("first_id"), blocks).cast("int").alias("block")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "first_id", "copies", "size", "embedding", "table", "cell", "block",
        F.when(F.col("blocks") > 1, F.col("cell")).otherwise(F.pmod("cell", F.lit(packs))).alias("place"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = cut_lineage(tasks.groupBy("table", "place", "low", "high").applyInArrow(
        _compare_cells(signs, tables), "first_id long, links long, root long"))

    linked = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    roots = components(found, "first_id", "root")
    classes = distinct.join(linked, "first_id", "left").join(roots, F.col("first_id") == F.col("node"), "left").select(
        *keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, keys, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
