"""Near-duplicate embeddings by a subspace pigeonhole join.

For unit vectors a least cosine is a greatest distance. The vectors are
rotated to their principal axes and cut into blocks of few dimensions. If two
vectors are close, then in at least one block their squared distance is within
the block's share of the allowed total. So each block is joined by itself,
under its share, and the union of what the blocks find misses no pair; it is
then checked on the whole vectors.

A block's space is halved along its leading axes into cells. A vector stays
in its cell and visits the other cells that lie within reach. Cells with many
vectors are cut into parts, and visitors come in slices, so that one task
holds a bounded number of rows. Pairs are never written out: tasks return the
number of links of each vector and as many links as connect the same vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from postlens.llm.components import connected_components
from postlens.llm.textblocks import whole_groups
from postlens.llm.vectors import is_whole, matrix, summed, usual_length
from postlens.session import ensure_checkpoint_dir, table_path

COSINE = 0.9
BLOCK_DIMENSIONS = 16
#: Entries of all vectors that stay in one part of a cell, about.
PART_ENTRIES = 1 << 20
#: A slice of visitors is this many times as large as a part.
SLICE_PARTS = 4
MOST_HALVINGS = 12
TILE = 512
#: Rotated vectors are compared in whole steps of 1/STEPS, in which single precision is exact.
STEPS = 2048


class Blocks:
    """Rotation of unit vectors into blocks, in whole steps, and the reach of each block."""

    def __init__(self, axes: np.ndarray, centre: np.ndarray, cosine: float):
        length = len(axes)
        self.count = max(1, round(length / BLOCK_DIMENSIONS))
        # leading axes are dealt to the blocks in turn, so that each block gets its share of the variance
        order = np.concatenate([np.arange(b, length, self.count) for b in range(self.count)])
        self.axes = np.rint(axes[:, order] * 2 ** 20)
        self.edges = np.append(0, np.cumsum([len(range(b, length, self.count)) for b in range(self.count)]))
        self.centre = self.rotated(centre[None, :])[0]
        self.cosine = cosine
        # rounding moves each coordinate by at most half a step, in both vectors
        most = np.sqrt(2 - 2 * cosine) * STEPS + np.sqrt(length) + 1
        self.reach = np.floor(most ** 2 * np.diff(self.edges) / length).astype(np.float32)

    def rotated(self, unit: np.ndarray) -> np.ndarray:
        """Whole coordinates; all sums are exact, so that every task finds the same."""
        return np.rint(np.rint(unit * 2 ** 20) @ self.axes / (2.0 ** 40 / STEPS)).astype(np.float32)

    def block(self, rotated: np.ndarray, b: int) -> np.ndarray:
        return rotated[:, self.edges[b]:self.edges[b + 1]]

    def cells(self, rotated: np.ndarray, b: int, halvings: int) -> np.ndarray:
        above = self.block(rotated, b)[:, :halvings] > self.block(self.centre[None, :], b)[:, :halvings]
        return above @ (1 << np.arange(above.shape[1], dtype=np.int64))

    def within_reach(self, rotated: np.ndarray, b: int, halvings: int) -> np.ndarray:
        """For each vector and cell of the block, whether the cell's near side is within reach."""
        gaps = (self.block(rotated, b)[:, :halvings] - self.block(self.centre[None, :], b)[:, :halvings]).astype(np.float64)
        bits = (np.arange(1 << gaps.shape[1])[:, None] >> np.arange(gaps.shape[1])) & 1
        squares = gaps ** 2
        above = gaps > 0
        return (squares * above) @ (1 - bits).T + (squares * ~above) @ bits.T <= self.reach[b]


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest entry so that squares neither vanish nor overflow."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _sides(places: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Two forms of some whole coordinates: left @ right.T >= 0 where the squared distance is at most reach.

    All terms are multiples of a half and small enough for single precision,
    so the sign is exact, in whichever task and order the sum is taken.
    """
    half, one = (places * places).sum(axis=1, keepdims=True) / 2, np.ones((len(places), 1), dtype=np.float32)
    return np.hstack([places, one, np.float32(reach / 2) - half]), np.hstack([places, -half, one])


class _Group:
    """The vectors of one task and their coordinates in each block up to the task's own."""

    def __init__(self, blocks: Blocks, b: int, vectors: np.ndarray):
        places = np.vstack([blocks.rotated(unit(vectors[i:i + TILE])) for i in range(0, len(vectors), TILE)])
        self.vectors, self.cosine = vectors, blocks.cosine
        self.left, self.right = _sides(blocks.block(places, b), blocks.reach[b])
        self.earlier = [_sides(blocks.block(places, i), blocks.reach[i]) for i in range(b)]

    def linked(self, ours: slice, theirs: slice) -> np.ndarray | None:
        """Pairs that this block is the first to find and whose cosine is large enough; None if there are none."""
        near = self.left[ours] @ self.right[theirs].T
        if near.max() < 0:
            return None
        close = near >= 0
        rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        a, b = ours.start + rows, theirs.start + columns
        found = close[np.ix_(rows, columns)] & (unit(self.vectors[a]) @ unit(self.vectors[b]).T >= self.cosine)
        for left, right in self.earlier:
            found &= left[a] @ right[b].T < 0
        if not found.any():
            return None
        linked = np.zeros(close.shape, dtype=bool)
        linked[np.ix_(rows, columns)] = found
        return linked


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least row connected to each row and to each column; the number of rows where there is none."""
    n = len(linked)
    rows = np.where(linked.any(axis=1), np.arange(n), n)
    while True:
        columns = np.where(linked, rows[:, None], n).min(axis=0)
        nearest = np.where(linked, columns[None, :], n).min(axis=1)
        nearest = np.append(nearest, n)[nearest]
        if (nearest == rows).all():
            return rows, columns
        rows = nearest


def _deal(blocks: Blocks, length: int, halvings: int, parts: np.ndarray, slices: int):
    """Arrow mapper that sends each vector to its own part and to those it visits."""
    starts = np.append(0, np.cumsum(parts.ravel()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, max(1, (1 << 22) // parts.size)):
                batch = whole.slice(at, max(1, (1 << 22) // parts.size))
                ids = np.asarray(batch.column("id")).view(np.uint64)
                places = blocks.rotated(unit(matrix(batch.column("vector"), length)))
                for b in range(blocks.count):
                    own_cell = blocks.cells(places, b, halvings) + b * parts.shape[1]
                    own = starts[own_cell] + (ids % parts.ravel()[own_cell].astype(np.uint64)).astype(np.int64)
                    rows, cells = np.nonzero(blocks.within_reach(places, b, halvings))
                    cells += b * parts.shape[1]
                    times = parts.ravel()[cells]
                    rows, ends = np.repeat(rows, times), np.cumsum(times)
                    part = np.arange(len(rows)) - np.repeat(ends - times, times) + np.repeat(starts[cells], times)
                    # of two parts one visits the other; which one alternates, so that all get visitors
                    goes = (own[rows] != part) & ((own[rows] < part) ^ ((own[rows] + part) % 2 == 1))
                    rows, part = rows[goes], part[goes]
                    slice_of = (ids[rows] // np.uint64(1 << 20) % np.uint64(slices)).astype(np.int64)
                    home = np.repeat(np.arange(len(ids)), slices)
                    tasks = np.concatenate([own[home] * slices + np.tile(np.arange(slices), len(ids)), part * slices + slice_of])
                    sent = pa.array(np.concatenate([home, rows]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tasks), pa.array(np.arange(len(sent)) >= len(home)),
                         *(batch.column(c).take(sent) for c in ("id", "copies", "vector"))],
                        names=["task", "visits", "id", "copies", "vector"])
    return deal


def _compare(blocks: Blocks, length: int, starts: np.ndarray, slices: int):
    """Arrow mapper that links the vectors of each task: (a, b, n_links), b connected to a."""
    def links(ids: np.ndarray, copies: np.ndarray, group: _Group, homes: int, inside: bool) -> Iterator[pa.RecordBatch]:
        for lo in range(0, homes, TILE):
            hi = min(lo + TILE, homes)
            own = range(lo, homes, TILE) if inside else []
            for at in [*own, *range(homes, len(ids), TILE)]:
                end = min(at + TILE, homes if at < homes else len(ids))
                linked = group.linked(slice(lo, hi), slice(at, end))
                if linked is None:
                    continue
                if at == lo:  # rows and columns are the same vectors
                    np.fill_diagonal(linked, True)
                rows, columns = _spanning(linked)
                if at == lo:
                    np.fill_diagonal(linked, False)
                some, also = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                a = [ids[lo + some]] + [ids[at + also]] * (at != lo)
                via = [ids[lo + rows[some]]] + [ids[lo + columns[also]]] * (at != lo)
                n = [linked[some] @ copies[at:end]] + [linked[:, also].T @ copies[lo:hi]] * (at != lo)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, via, n)], names=["a", "b", "n_links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "task"):
            tasks = np.asarray(group["task"])
            edges = [0, *(np.flatnonzero(np.diff(tasks)) + 1), len(tasks)]
            for lo, hi in zip(edges, edges[1:], strict=False):
                rows = group.slice(lo, hi - lo).combine_chunks()
                b = int(np.searchsorted(starts, tasks[lo] // slices, side="right")) - 1
                homes = int(np.sum(~np.asarray(rows["visits"])))
                # vectors at home in one part meet in its first slice
                vectors = _Group(blocks, b, matrix(rows["vector"].chunk(0), length))
                yield from links(np.asarray(rows["id"]), np.asarray(rows["copies"]), vectors, homes, tasks[lo] % slices == 0)
    return compare


def linked_vectors(vectors: DataFrame, length: int, cosine: float = COSINE) -> DataFrame:
    """Links between different vectors (id, copies, vector), as rows (a, b, n_links).

    Each row says that a is connected to b and that n_links rows, counted
    with their copies, are within the cosine of a. A vector can have several
    rows; their counts add up.
    """
    n = vectors.count()
    part_rows = max(1, PART_ENTRIES // length)
    centre = summed(vectors, "vector", length, lambda x: unit(x).sum(axis=0)) / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        z = unit(x) - centre
        return z.T @ z

    axes = np.linalg.eigh(summed(vectors, "vector", length, products).reshape(length, length))[1][:, ::-1]
    blocks = Blocks(axes, centre, cosine)
    halvings = min(MOST_HALVINGS, int(np.diff(blocks.edges).min()), max(0, int(np.ceil(np.log2(n / part_rows)))))
    slices = int(np.ceil(n / (SLICE_PARTS * part_rows)))

    def homes(x: np.ndarray) -> np.ndarray:
        places = blocks.rotated(unit(x))
        return np.stack([np.bincount(blocks.cells(places, b, halvings), minlength=1 << halvings) for b in range(blocks.count)])

    counts = summed(vectors, "vector", length, homes, "long").reshape(blocks.count, -1)
    parts = np.maximum(1, -(-counts // part_rows))
    block_starts = np.append(0, np.cumsum(parts.sum(axis=1)))[:-1]
    dealt_type = StructType([StructField("task", LongType()), StructField("visits", BooleanType()),
                             *vectors.select("id", "copies", "vector").schema.fields])
    dealt = vectors.select("id", "copies", "vector").mapInArrow(_deal(blocks, length, halvings, parts, slices), dealt_type)
    # by number, not by hash, which would put several groups into one task and leave others idle
    return (dealt.repartitionById(int(parts.sum()) * slices, F.col("task").cast("int")).sortWithinPartitions("task", "visits")
            .mapInArrow(_compare(blocks, length, block_starts, slices), "a long, b long, n_links long"))


def duplicate_embeddings(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and component of every row of (vec_id, embedding).

    Returns vec_id, n_links (other rows whose cosine is at least the given
    one), component_id (the least vec_id connected to it, itself included)
    and kept (whether that is its own). Equal vectors are compared once.

    Rows are never merged: repeated rows link with each other. Null and zero
    vectors, those with null, infinite or undefined entries, and those not
    of the most frequent length link with nothing. A row without a vec_id
    counts as a row, but names no component unless it is alone; then both
    are null and it is kept.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    fine = is_whole("vector") & F.exists("vector", lambda c: c != 0)
    length = usual_length(rows.where(fine), "vector")
    fine = fine & (F.size("vector") == length)
    keyed = rows.where(fine).select("vec_id", F.xxhash64("vector").alias("id"), "vector")
    members = keyed.select("vec_id", "id").checkpoint()
    alone = rows.where(~fine).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not length:
        return alone.withColumn("kept", F.lit(True))
    vectors = keyed.groupBy("id").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")).checkpoint()
    linked = linked_vectors(vectors, length, cosine).checkpoint()
    none = F.lit(None)
    texts = (members.select("id", "vec_id", F.lit(1).alias("copies"), none.cast("long").alias("component"),
                            F.lit(0).cast("long").alias("partners"))
             .union(connected_components(linked).select("node", none, F.lit(0), "component", F.lit(0)))
             .union(linked.select("a", none, F.lit(0), none, "n_links"))
             .groupBy("id").agg(F.min("vec_id").alias("least"), F.coalesce(F.max("component"), "id").alias("component"),
                                (F.sum("partners") + F.sum("copies") - 1).alias("n_links")))
    components = texts.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = members.join(texts.join(components, "component").select("id", "component_id", "n_links"), "id")
    return (placed.select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def duplicates_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every row of the embeddings table."""
    return duplicate_embeddings(spark.read.parquet(table_path(data_dir, "embeddings")))
