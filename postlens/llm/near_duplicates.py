"""Near-duplicate documents by a chosen-path set similarity join.

Each text is the set of its five-word shingles. A run of the join walks every
set down a path: at each node a hash seeded by the path so far samples one of
the set's shingles, and sets that sample the same shingle stay together. Two
sets of Jaccard similarity s stay together at a node with probability s. A
bucket is compared as soon as it is small; only crowded buckets are split
further. Independent runs repeat until the target recall is reached.

Buckets are compared on short signatures, which only decides what is worth an
exact check: the texts connected that way are then compared shingle by
shingle, and only exact similarities count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.stored import stored
from postlens.llm.textblocks import TextBlock, mix, text_blocks, whole_groups
from postlens.session import ensure_checkpoint_dir, table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
DEPTH = 3
BUCKET_ROWS = 256
FAMILY_ROWS = 1024
SIGNATURE_BINS = 128


def runs_needed(similarity: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair of that similarity met at full depth with probability recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One byte per bin of the hash range: from the least shingle in it, 0 if none."""
    n = len(bounds) - 1
    values = mix(shingles)
    cells = np.repeat(np.arange(n), np.diff(bounds)) * SIGNATURE_BINS + (values % np.uint64(SIGNATURE_BINS)).astype(np.int64)
    least = np.full(n * SIGNATURE_BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(least, cells, values)
    low = ((least >> np.uint64(40)) % np.uint64(255)).astype(np.uint8) + np.uint8(1)
    return np.where(least == np.iinfo(np.uint64).max, 0, low).astype(np.uint8).reshape(n, SIGNATURE_BINS)


def _walk(shingles: np.ndarray, bounds: np.ndarray, runs: int, depth: int) -> list[np.ndarray]:
    """Node reached by each set after 1 to depth steps, as arrays of (sets, runs)."""
    counts = np.diff(bounds)
    nodes = [np.zeros((len(counts), runs), dtype=np.uint64) for _ in range(depth)]
    for run in range(runs):
        factor = np.uint64(int(mix(np.array([run + 1], dtype=np.uint64))[0]) | 1)
        drawn = shingles * factor
        for step in range(depth):
            least = np.minimum.reduceat(drawn, bounds[:-1])
            nodes[step][:, run] = mix(least + np.uint64(step)) if not step else mix(nodes[step - 1][:, run] ^ least)
            if step + 1 < depth:
                drawn = (shingles ^ np.repeat(nodes[step][:, run], counts)) * factor
    return nodes


def _sketch(size: int, runs: int, depth: int):
    """Arrow mapper from (text_id, text) to signatures and paths; texts without words give no row."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in text_blocks(batch.column("text")):
                shingles, bounds = block.shingles(size)
                full = np.flatnonzero(np.diff(bounds))
                if not len(full):
                    continue
                bounds = np.append(bounds[full], bounds[-1])
                signatures = _signatures(shingles, bounds)
                flat = np.arange(len(full) + 1, dtype=np.int32) * runs
                paths = [pa.ListArray.from_arrays(flat, x.view(np.int64).ravel())
                         for x in _walk(shingles, bounds, runs, depth)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_id").slice(at, len(block)).take(pa.array(full)),
                     pa.array([x.tobytes() for x in signatures], pa.binary()), *paths],
                    names=["text_id", "signature", *(f"p{i}" for i in range(depth))])
    return sketch


def _roots(linked: np.ndarray) -> np.ndarray:
    """Least index connected to each row of a symmetric boolean matrix."""
    n = len(linked)
    linked = linked | np.eye(n, dtype=bool)
    roots = np.arange(n)
    while True:
        nearest = np.where(linked, roots, n).min(axis=1)
        nearest = nearest[nearest]
        if (nearest == roots).all():
            return roots
        roots = nearest


def _spanning(linked: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Index that each row of a symmetric boolean matrix is joined to, its own if none.

    The joins connect what is linked. Rows of two sides, 1 and 2, are each
    joined elsewhere already; then only the groups of the sides are joined,
    one row for each, so that a large group cut into many pieces needs few
    joins per row.
    """
    roots = _roots(linked)
    if not side[0]:
        return roots
    heads = _roots(linked & (side[:, None] == side[None, :]))
    own = np.arange(len(roots))
    return np.where(heads == own, roots, own)


def _alike(similarity: float):
    """Arrow mapper that links the texts of each bucket whose signatures may reach the similarity."""
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            buckets, ids, sides = (np.asarray(table[c]) for c in ("bucket", "text_id", "side"))
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE_BINS)
            edges = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)]
            a, b = [], []
            for lo, hi in zip(edges, edges[1:], strict=False):
                if hi - lo < 2:
                    continue
                own = signatures[lo:hi]
                filled = own != 0
                either = SIGNATURE_BINS - (~filled).astype(np.float32) @ (~filled).T.astype(np.float32)
                same = np.stack([((own == row) & filled).sum(axis=1) for row in own])
                # five standard deviations below the threshold still pass
                slack = 5 * np.sqrt(similarity * (1 - similarity) / np.maximum(either, 1))
                roots = _spanning(same >= (similarity - slack) * either, sides[lo:hi])
                moved = np.flatnonzero(roots != np.arange(hi - lo))
                a.append(ids[lo:hi][moved])
                b.append(ids[lo:hi][roots[moved]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])
    return alike


def _overlaps(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sizes of all sets and of all their intersections."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.lexsort((owner, shingles))
    shingles, owner = shingles[order], owner[order]
    fresh = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))
    shingles, owner = shingles[fresh], owner[fresh]
    sizes = np.bincount(owner, minlength=n)
    column = np.cumsum(np.append(False, shingles[1:] != shingles[:-1]))
    shared = np.bincount(column)[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner = owner[shared]
    common = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for at in range(0, int(column.max()) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        held = np.zeros((n, width), dtype=np.float32)
        held[owner[lo:hi], column[lo:hi] - at] = 1
        common += held @ held.T
    return sizes, common


def _verify(size: int, similarity: float):
    """Arrow mapper that compares the texts of each family part exactly."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            parts = np.asarray(table["part"])
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
            out = []
            for lo, hi in zip(edges, edges[1:], strict=False):
                part = table.slice(lo, hi - lo).combine_chunks()
                ids, docs, side = (np.asarray(part[c]) for c in ("text_id", "n_docs", "side"))
                shingles, bounds = TextBlock(part["text"].chunk(0)).shingles(size)
                sizes, common = _overlaps(shingles, bounds)
                linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
                np.fill_diagonal(linked, False)
                roots = _spanning(linked, side)
                if side[0]:  # two different blocks of a large family: only pairs across them are new
                    linked &= side[:, None] != side[None, :]
                out.append((ids, ids[roots], linked @ docs))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)],
                                             names=["a", "b", "n_links"])
    return verify


def _buckets(sketches: DataFrame, depth: int, bucket_rows: int) -> DataFrame:
    """Sets of two or more texts to compare: (bucket, text_id, side).

    Each path ends at its shallowest node that is not crowded. A node that is
    crowded even at full depth is cut into pieces. Each piece makes a bucket,
    and so do every two of them, so that all its texts still meet; side is
    then 1 or 2 by piece, and 0 in all other buckets. Runs often gather the
    same texts; those are compared once.
    """
    steps = [f"p{i}" for i in range(depth)]
    # nodes of a path lie in each other, so crowded ones are few: at most depth * runs / bucket_rows per text
    crowded = stored(sketches.select(F.explode(F.concat(*steps)).alias("node")).groupBy("node")
                     .agg(F.count("*").alias("n")).where(F.col("n") > bucket_rows), "crowded-nodes")
    paths = sketches.select("text_id", F.explode(F.arrays_zip(*steps)).alias("p")).select("text_id", "p.*")
    for i, step in enumerate(steps):
        paths = paths.join(crowded.select(F.col("node").alias(step), F.col("n").alias(f"n{i}")), step, "left")
    # powers of two, so that runs with more or fewer texts of a group cut it at the same places
    pieces = F.pow(F.lit(2), F.ceil(F.log2(F.col(f"n{depth - 1}") / bucket_rows))).cast("long")
    own = F.pmod(F.xxhash64("text_id"), pieces)
    met = F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda other: F.struct(
        F.xxhash64(steps[-1], F.least(own, other), F.greatest(own, other)).alias("node"),
        F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side")))
    node = F.coalesce(*(F.when(F.col(f"n{i}").isNull(), F.col(step)) for i, step in enumerate(steps)))
    whole = F.array(F.struct(node.alias("node"), F.lit(0).alias("side")))
    placed = paths.select("text_id", F.explode(F.when(node.isNull(), met).otherwise(whole)).alias("at"))
    return (placed.groupBy("at.node").agg(F.array_sort(F.collect_list(F.struct("text_id", "at.side"))).alias("texts"))
            .where(F.size("texts") > 1).select(F.xxhash64("texts").alias("bucket"), "texts")
            .dropDuplicates(["bucket"]).select("bucket", F.explode("texts").alias("text")).select("bucket", "text.*"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                           recall: float = RECALL) -> DataFrame:
    """Class and number of near-duplicate partners of every document.

    Takes doc_id and text; returns doc_id, class_id (the least doc_id of the
    documents linked to it directly or through others) and n_links (the other
    documents whose shingle sets have at least the given Jaccard similarity).

    Equal texts are compared once and counted in full. Null texts and texts
    without words link to nothing and are classes of their own. A text
    shorter than a shingle is one shingle. Rows are never merged: repeated
    rows come back as often as they are given, and count as documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    runs = runs_needed(similarity, recall)
    steps = [f"p{i}" for i in range(DEPTH)]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    worded = keyed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    members = worded.select("doc_id", "text_id").checkpoint()
    sketches = (worded.select("text_id", "text")
                .mapInArrow(_sketch(shingle_words, runs, DEPTH),
                            "text_id long, signature binary, " + ", ".join(f"{p} array<long>" for p in steps))
                .dropDuplicates(["text_id"]).checkpoint())
    buckets = _buckets(sketches, DEPTH, BUCKET_ROWS).join(sketches.select("text_id", "signature"), "text_id")
    likely = (buckets.repartition("bucket").sortWithinPartitions("bucket", "text_id")
              .mapInArrow(_alike(similarity), "a long, b long"))
    families = connected_components(likely).withColumnRenamed("node", "text_id")
    linked = _exact_links(worded, families, similarity, shingle_words).checkpoint()
    # what is known of each text, from its documents, its component and its links
    none = F.lit(None)
    texts = (members.select("text_id", "doc_id", F.lit(1).alias("n_docs"), none.cast("long").alias("component"),
                            F.lit(0).cast("long").alias("partners"))
             .union(connected_components(linked.where("a != b")).select("node", none, F.lit(0), "component", F.lit(0)))
             .union(linked.select("a", none, F.lit(0), none, "n_links"))
             .groupBy("text_id").agg(
                 F.min("doc_id").alias("least"), F.coalesce(F.max("component"), "text_id").alias("component"),
                 (F.sum("partners") + F.sum("n_docs") - 1).alias("n_links")))
    classes = texts.groupBy("component").agg(F.min("least").alias("class_id"))
    placed = members.join(texts.join(classes, "component").select("text_id", "class_id", "n_links"), "text_id")
    alone = keyed.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return (placed.select("doc_id", "class_id", "n_links")
            .union(alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))))


def _exact_links(worded: DataFrame, families: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Spanning links (a, b) and partner counts of the texts in each family.

    A family larger than a block is compared block against block, each pair
    of blocks in a task of its own.
    """
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / FAMILY_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    placed = (families.join(sizes, "component")
              .select("text_id", "component", own.alias("own"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")))
    part = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    placed = placed.select("text_id", part.alias("part"), side.alias("side"))
    bodies = (worded.join(families.select("text_id"), "text_id", "left_semi")
              .groupBy("text_id").agg(F.first("text").alias("text"), F.count("*").alias("n_docs")))
    return (placed.join(bodies, "text_id").repartition("part").sortWithinPartitions("part", "text_id")
            .select("part", "text_id", "n_docs", "side", "text")
            .mapInArrow(_verify(shingle_words, similarity), "a long, b long, n_links long"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Drop all but one document of each near-duplicate class; columns stay as they are.

    The document with the least doc_id stays. Rows that share a doc_id but
    not the text are different documents; of rows that share both one
    stays. Documents without a doc_id are kept.
    """
    digest = F.xxhash64("text")
    named = docs.where("doc_id is not null").select(F.struct("doc_id", digest.alias("digest")).alias("doc_id"), "text")
    first = (near_duplicate_classes(named, similarity).where("doc_id = class_id")
             .select(F.col("doc_id.doc_id").alias("_first_id"), F.col("doc_id.digest").alias("_first_digest")))
    kept = docs.join(first, (F.col("doc_id") == F.col("_first_id")) & (digest == F.col("_first_digest")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null")).select(docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of partners of every document of the corpus."""
    return near_duplicate_classes(spark.read.parquet(table_path(data_dir, "documents")))
