"""Quality classifier by Bradley-Terry pairwise ranking.

Every document has a strength, a linear function of the measures of its text.
In a pair of a good and a bad document the good one wins with the probability
sigmoid(difference of strengths); the weights are learned by logistic loss on
the differences of the measures, over all pairs. Pairs are not written out:
documents of nearly equal strength are summed up, and the sums of good
documents meet those of bad ones. The threshold is the strength below which the
labelled documents hold as many documents as have the bad label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postlens.llm.language import held_out
from postlens.llm.textblocks import TextBlock, text_blocks
from postlens.operators.rankings import global_rank
from postlens.session import ensure_checkpoint_dir, table_path

CUT = 0.3
PENALTY = 1e-4
PASSES = 50
STEP = 1 / 8  # documents whose strengths differ by less are summed up
MOST_STEPS = 1000

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?'\"()-",
          "bang": b"!", "bar": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~", "line": b"\n", "wide": bytes(range(0xC0, 0x100))}
_CLASS = np.zeros(256, dtype=np.int64)
for _i, _bytes in enumerate(_KINDS.values(), 1):
    _CLASS[list(_bytes)] = _i

MEASURES = (*_KINDS, "words", "word_length", "long_words", "distinct_words", "distinct_phrases", "repeated_next", "short")


def measures(block: TextBlock) -> np.ndarray:
    """One row of MEASURES per text; an empty text has zeros but for short."""
    n = len(block)
    sizes, words = np.diff(block.bounds), np.diff(block.first)
    row = np.repeat(np.arange(n), sizes)
    width = len(_KINDS) + 1
    kinds = np.bincount(row * width + _CLASS[block.data], minlength=n * width).reshape(n, width)[:, 1:]
    hashes = block.word_hashes()
    owner = np.repeat(np.arange(n), words)
    lengths = block.ends - block.starts

    def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, of))
        fresh = np.append(True, (np.diff(of[order]) != 0) | (values[order][1:] != values[order][:-1]))[:len(order)]
        return np.bincount(of[order][fresh], minlength=n)

    shingles, bounds = block.shingles(3)
    phrases = np.diff(bounds)
    same = (owner[1:] == owner[:-1]) & (hashes[1:] == hashes[:-1])
    some = np.maximum(words, 1)
    columns = [
        *(np.sqrt(kinds / np.maximum(sizes, 1)[:, None]).T), np.log1p(words),
        np.bincount(owner, lengths, minlength=n) / some / 10, np.bincount(owner, lengths > 25, minlength=n) / some,
        distinct(hashes, owner) / some, distinct(shingles, np.repeat(np.arange(n), phrases)) / np.maximum(phrases, 1),
        np.bincount(owner[1:][same], minlength=n) / some, 1 / (1 + words / 10)]
    return np.stack(columns, axis=1).astype(np.float64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, block in text_blocks(batch.column("text")):
            found = measures(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(block)),
                 pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(pa.list_(pa.float64()))],
                names=["doc_id", "measures"])


class QualityModel(NamedTuple):
    """Weights of the measures and the strength at the threshold."""

    weights: np.ndarray
    threshold: float

    def scores(self, found: np.ndarray) -> np.ndarray:
        """Score from 0 to 1, CUT at the threshold."""
        return 1 / (1 + np.exp(np.clip(self.threshold - found @ self.weights, -500, 500)) * (1 - CUT) / CUT)


def _summed(weights: np.ndarray, step: float):
    """Arrow mapper from (good, measures) to sums by good and strength: of 1, the measures and their products."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            good = np.asarray(batch.column("good"))
            found = np.asarray(batch.column("measures").flatten()).reshape(len(good), -1)
            places = np.stack([good, np.floor(found @ weights / step).astype(np.int64)], axis=1)
            keys, group = np.unique(places, axis=0, return_inverse=True)
            rows = np.column_stack([np.ones(len(found)), found])
            order = np.argsort(group.ravel(), kind="stable")
            edges = np.append(np.flatnonzero(np.diff(group.ravel()[order], prepend=-1)), len(order))
            sums = np.stack([rows[order[lo:hi]].T @ rows[order[lo:hi]] for lo, hi in zip(edges, edges[1:], strict=False)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(list(sums.reshape(len(keys), -1)))],
                names=["good", "place", "sums"])
    return summed


def _sums(measured: DataFrame, weights: np.ndarray, step: float) -> list[np.ndarray]:
    """Sums of the bad and of the good documents by strength, each an array of square matrices."""
    parts = measured.select("good", "measures").mapInArrow(_summed(weights, step), "good long, place long, sums array<double>")
    rows = parts.groupBy("good", "place").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
    width = len(weights) + 1
    return [np.array([r.sums.toArray() for r in rows if r.good == kind]).reshape(-1, width, width) for kind in (0, 1)]


def _all_pairs(bad: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a bad document, its gradient and its curvature."""
    n_bad, n_good = bad[:, 0, 0], good[:, 0, 0]
    sum_bad, sum_good = bad[:, 0, 1:], good[:, 0, 1:]
    ahead = (sum_good @ weights / n_good)[:, None] - (sum_bad @ weights / n_bad)[None, :]
    lost = np.exp(-np.logaddexp(0, ahead))
    unsure = lost * (1 - lost)
    pairs = n_good.sum() * n_bad.sum()
    loss = n_good @ np.logaddexp(0, -ahead) @ n_bad
    gradient = n_good @ lost @ sum_bad - (lost @ n_bad) @ sum_good
    crossed = sum_good.T @ unsure @ sum_bad
    curvature = (np.tensordot(unsure @ n_bad, good[:, 1:, 1:], 1) + np.tensordot(n_good @ unsure, bad[:, 1:, 1:], 1)
                 - crossed - crossed.T)
    return loss / pairs, gradient / pairs, curvature / pairs


def _learn_weights(measured: DataFrame) -> np.ndarray:
    """Weights of least penalised loss over all pairs, by Newton's method; each pass reads all rows."""
    weights = np.zeros(len(MEASURES))
    bad, good = _sums(measured, weights, STEP)
    loss, gradient, curvature = _all_pairs(bad, good, weights)
    # measures that vary much between good and bad documents get smaller weights; at equal strengths
    # the curvature is a quarter of the mean squared difference
    spread = 4 * np.diag(curvature)
    penalty = PENALTY * np.where(spread > 1e-12, spread, 1)
    move, size = np.linalg.solve(curvature + np.diag(penalty), -gradient), 1.0
    for _ in range(PASSES):
        tried = weights + size * move
        step = max(STEP, 6 * np.sqrt(tried ** 2 @ spread) / MOST_STEPS)
        found = _all_pairs(*_sums(measured, tried, step), tried)
        gain = loss - found[0] + penalty @ (weights ** 2 - tried ** 2) / 2
        if gain < -1e-4 * loss:
            size /= 4
            if size < 1e-3:
                break
            continue
        weights, (loss, gradient, curvature) = tried, found
        if gain < 1e-4 * loss:  # sums of nearly equal strengths tell no finer
            break
        move, size = np.linalg.solve(curvature + np.diag(penalty), -gradient - penalty * weights), 1.0
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, good as 0 or 1).

    All labels are used, and each good document meets each bad one. Texts are
    measured where they are read, so that only their measures are shuffled
    to the labels.
    Without both kinds nothing can be ranked: all documents then score CUT.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = (docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, measures array<double>")
                .join(labels.where("good is not null").select("doc_id", F.col("good").cast("long").alias("good")), "doc_id")
                .checkpoint())
    n_good, n_bad = measured.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum(1 - F.col("good")), F.lit(0))).first()
    if not n_good or not n_bad:
        return QualityModel(np.zeros(len(MEASURES)), 0.0)
    weights = _learn_weights(measured)
    strength = F.aggregate(F.zip_with("measures", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w),
                           F.lit(0.0), lambda total, x: total + x)
    # the exact percentile between two neighbours in the order of all strengths
    place = (n_good + n_bad - 1) * n_bad / (n_good + n_bad)
    ranked = global_rank(measured.select(strength.alias("strength")), [F.col("strength")])
    near = [r.strength for r in ranked.where(F.col("rank").isin(int(place) + 1, int(place) + 2)).orderBy("rank").collect()]
    return QualityModel(weights, near[0] + (near[-1] - near[0]) * (place % 1))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add column quality_score, from 0 to 1, to all documents; other columns stay.

    Only the text is looked at, all of it. Null and empty texts are scored
    like texts without words.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(measures(block)) for _, block in text_blocks(batch.column("text"))]
            yield batch.append_column("quality_score", pa.array(np.concatenate([*found, np.zeros(0)])))

    kept = docs.drop("quality_score")
    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("quality_score", DoubleType())]))


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Documents that reach the threshold, with their columns as they are."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(measures(block)) >= CUT for _, block in text_blocks(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate([*found, np.zeros(0, dtype=bool)])))

    return docs.mapInArrow(keep, docs.schema)


def fit_on_tables(spark: SparkSession, data_dir: str) -> QualityModel:
    """Model of the folder's quality labels, but for the held-out fifth."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return fit_quality(docs, labels.select("doc_id", F.col("quality").cast("int").alias("good")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document of the corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    scored = score_quality(docs, fit_on_tables(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= CUT).cast("int").alias("predicted"))
