"""Document lengths in flat token files that have no index.

A flat token file is a row of fixed-width token identifiers with a separator
after each document. Blocks of the files are searched for the separator at
once; a prefix scan over the blocks' counts and last separators then joins the
documents that go on from one block to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir

BLOCK_BYTES = 8 << 20


def _separators(separator: int, width: int, block_bytes: int):
    """Arrow mapper from blocks (path, block) to the token positions of their separators."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(*(batch.column(c).to_pylist() for c in ("path", "block")), strict=True):
                system, name = FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path[:7] != "file://" else path)
                with system.open_input_file(name) as file:
                    file.seek(block * block_bytes)
                    data = file.read(block_bytes)
                tokens = np.frombuffer(data, dtype=f"<u{width}", count=len(data) // width)
                ends = np.flatnonzero(tokens == separator) + block * (block_bytes // width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([ends], pa.list_(pa.int64()))], names=["path", "block", "ends"])
    return search


def document_lengths(spark: SparkSession, path: str, separator: int = 0, width: int = 2,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents of the flat token files under a path.

    Returns path, doc_no (from 0 in each file), start (its first token) and
    n_tokens, the separator not counted. width is 1, 2, 4 or 8 bytes per
    token, little-endian. Two separators in a row hold an empty document.
    Tokens after the last separator are a document too; an incomplete last
    token is left out. Empty files and folders without files give no rows.
    """
    ensure_checkpoint_dir(spark)
    block_bytes -= block_bytes % width
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0"))
    last = F.floor((F.col("tokens") * width - 1) / block_bytes)
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    found = (blocks.repartition("path", "block")
             .mapInArrow(_separators(separator, width, block_bytes), "path string, block long, ends array<long>").checkpoint())
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = sums.select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs_before"),
                          F.coalesce(F.max("last").over(before), F.lit(-1)).alias("end_before"))
    starts = F.transform(F.concat(F.array("end_before"), F.col("ends")), lambda e: e + 1)
    closed = (found.where(F.size("ends") > 0).join(carried, ["path", "block"])
              .select("path", "docs_before", F.posexplode(F.arrays_zip(
                  F.slice(starts, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))).alias("i", "doc"))
              .select("path", (F.col("docs_before") + F.col("i")).alias("doc_no"), F.col("doc.start").alias("start"),
                      (F.col("doc.end") - F.col("doc.start")).alias("n_tokens")))
    ends = sums.groupBy("path").agg(F.sum("n").alias("doc_no"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"))
    opened = (ends.join(files, "path").where("start < tokens")
              .select("path", "doc_no", "start", (F.col("tokens") - F.col("start")).alias("n_tokens")))
    return closed.union(opened)
