"""Removal of passages that repeat earlier text, by relative Lempel-Ziv parsing.

The corpus is its own reference. An index of it is dealt into blocks by the
hash of anchors: in every run of 20 words, the 8-word phrase of least hash, so
that equal runs always meet in the same block. Each document is parsed against
every block that holds one of its anchors. A factor is a longest stretch of
consecutive windows copied from one earlier place. Windows across a factor's
boundary have anchors too, and are looked up like any other, so no copy is
missed where two factors meet.

Text that repeats inside one batch of documents is settled there; a batch
sends each of its distinct windows once, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.textblocks import TextBlock, mix, text_blocks
from postlens.session import table_path

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
#: Corpus bytes whose anchors one reference block holds.
BLOCK_TEXT_BYTES = 16 << 20

_ENTRY = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("n", "<i4")])
_FACTOR = np.dtype([("doc", "<i8"), ("start", "<i4"), ("n", "<i4")])


def _anchors(block: TextBlock, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, window hash and anchor hash of every window of the block."""
    at, windows = block.ngrams(window)
    starts, phrases = block.ngrams(anchor)
    least = np.full(len(block.starts), np.iinfo(np.uint64).max, dtype=np.uint64)
    least[starts] = phrases
    reach, width = 1, window - anchor + 1
    while reach < width:  # sliding minimum over width phrases by doubling
        step = min(reach, width - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    return at, windows, least[at]


def _runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs that begin where new is true."""
    begin = np.flatnonzero(new)
    return begin, np.diff(np.append(begin, len(new)))


def _index(blocks: int, window: int, anchor: int):
    """Arrow mapper from (doc_id, text) to packed index entries per reference block.

    Also returns, under negative numbers, the factors that copy an earlier
    place of the same text block.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch.column("text")):
                words, hashes, anchors = _anchors(texts, window, anchor)
                if not len(words):
                    continue
                ids = np.asarray(batch.column("doc_id").slice(at, len(texts)))
                row = np.searchsorted(texts.first, words, side="right") - 1
                docs, starts = ids[row], (words - texts.first[row]).astype(np.int32)
                order = np.lexsort((starts, docs, hashes))
                group = np.cumsum(np.append(False, np.diff(hashes[order].view(np.int64)) != 0))
                head = order[np.flatnonzero(np.append(True, np.diff(group) != 0))][group]
                later = np.zeros(len(words), dtype=bool)
                later[order] = (docs[order] != docs[head]) | (starts[order] != starts[head])
                out_blocks, out_data = [], []
                if later.any():
                    docs_l, starts_l = docs[later], starts[later]
                    begin, n = _runs(np.append(True, (np.diff(docs_l) != 0) | (np.diff(starts_l) != 1)))
                    out_blocks.append(-1 - int(hashes[0] % np.uint64(1000)))  # any task can pass them on
                    out_data.append(_packed(docs_l[begin], starts_l[begin], n))
                docs, starts, hashes, anchors = (x[~later] for x in (docs, starts, hashes, anchors))
                begin, n = _runs(np.append(True, (np.diff(anchors.view(np.int64)) != 0) | (np.diff(docs) != 0)
                                           | (np.diff(starts) != 1)))
                entries = np.empty(len(begin), dtype=_ENTRY)
                entries["anchor"], entries["doc"], entries["start"], entries["n"] = (
                    anchors[begin], docs[begin], starts[begin], n)
                target = (mix(anchors[begin]) % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(target, kind="stable")
                short = hashes.astype(np.uint32)
                windows = np.repeat(begin[order] - np.append(0, np.cumsum(n[order])[:-1]), n[order]) + np.arange(len(short))
                short, entries, target = short[windows], entries[order], target[order]
                ends = np.append(0, np.cumsum(n[order]))
                edges = np.append(np.flatnonzero(np.append(True, np.diff(target) != 0)), len(target))
                for lo, hi in zip(edges, edges[1:], strict=False):
                    out_blocks.append(int(target[lo]))
                    out_data.append(np.int64(hi - lo).tobytes() + entries[lo:hi].tobytes() + short[ends[lo]:ends[hi]].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(out_blocks, pa.int64()), pa.array(out_data, pa.binary())],
                                                 names=["block", "data"])
    return index


def _packed(docs: np.ndarray, starts: np.ndarray, n: np.ndarray) -> bytes:
    factors = np.empty(len(docs), dtype=_FACTOR)
    factors["doc"], factors["start"], factors["n"] = docs, starts, n
    return factors.tobytes()


def _parse_block(packed: list[bytes]) -> bytes:
    """Factors that copy an earlier document or place of this reference block."""
    entries, shorts = [], []
    for data in packed:
        count = int(np.frombuffer(data, np.int64, 1)[0])
        end = 8 + count * _ENTRY.itemsize
        entries.append(np.frombuffer(data[8:end], _ENTRY))
        shorts.append(np.frombuffer(data[end:], np.uint32))
    entries, shorts = np.concatenate(entries), np.concatenate(shorts)
    first = np.append(0, np.cumsum(entries["n"])[:-1])
    order = np.argsort(entries["anchor"])
    anchors = entries["anchor"][order]
    same = anchors[1:] == anchors[:-1]
    order = order[np.append(False, same) | np.append(same, False)]  # anchors met once have no copy
    entries, first = entries[order], first[order]
    n = entries["n"]
    within = np.arange(n.sum()) - np.repeat(np.append(0, np.cumsum(n)[:-1]), n)
    short = shorts[np.repeat(first, n) + within]
    anchors, docs = np.repeat(entries["anchor"], n), np.repeat(entries["doc"], n)
    starts = np.repeat(entries["start"], n) + within.astype(np.int32)
    order = np.lexsort((starts, docs, short, anchors))
    anchors, docs, starts, short = anchors[order], docs[order], starts[order], short[order]
    if not len(docs):
        return b""
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (short[1:] != short[:-1]))
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (docs != docs[head]) | (starts != starts[head])
    docs, starts, source, origin = docs[later], starts[later], docs[head][later], starts[head][later]
    if not len(docs):
        return b""
    order = np.lexsort((starts, docs))
    docs, starts, source, origin = docs[order], starts[order], source[order], origin[order]
    # a factor goes on while its next window continues the same earlier place
    begin, length = _runs(np.append(True, (np.diff(docs) != 0) | (np.diff(starts) != 1)
                                    | (np.diff(source) != 0) | (np.diff(origin) != 1)))
    return _packed(docs[begin], starts[begin], length)


def _parse(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packed = [x for batch in rows for x in batch.column("data").to_pylist()]
    factors = np.frombuffer(b"".join(packed) if key[0].as_py() < 0 else _parse_block(packed), _FACTOR)
    yield pa.RecordBatch.from_arrays([pa.array(factors[c]) for c in _FACTOR.names], names=["doc_id", "start", "n"])


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Runs of windows, per document, whose words also start earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier
    start. Returns doc_id, start (the first word) and n, the number of windows
    of each factor.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_TEXT_BYTES
    return (texts.mapInArrow(_index(blocks, window, anchor), "block long, data binary")
            .groupBy("block").applyInArrow(_parse, "doc_id long, start int, n int"))


def _cut(window: int):
    """Arrow mapper that removes the words covered by each document's spans."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch.column("text")):
                counts = np.diff(texts.first)
                spans = batch.column("spans").slice(at, len(texts))
                row = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(spans), 0))
                start, n = (pc.struct_field(spans.flatten(), c).to_numpy(zero_copy_only=False) for c in ("start", "n"))
                end = texts.first[row + 1]
                change = np.zeros(len(texts.starts) + 1, dtype=np.int64)
                np.add.at(change, np.minimum(texts.first[row] + start, end), 1)
                np.add.at(change, np.minimum(texts.first[row] + start + n + window - 1, end), -1)
                words_left = np.cumsum(change)[:-1] == 0
                left = np.append(0, np.cumsum(words_left))
                removed = counts - np.diff(left[texts.first])
                kept_texts = []
                # keep each remaining word and a space after it, then drop the last space
                keep = np.zeros(len(texts.data) + 2, dtype=np.int8)
                np.add.at(keep, texts.starts[words_left], 1)
                np.add.at(keep, texts.ends[words_left], -1)
                inside = np.cumsum(keep)[:len(texts.data) + 1].astype(bool)
                spaced = np.append(texts.data, np.uint8(32))
                for row in range(len(texts)):
                    lo, hi = texts.bounds[row], texts.bounds[row + 1]
                    own = slice(texts.first[row], texts.first[row + 1])
                    ends = texts.ends[own][words_left[own]]
                    if not len(ends):
                        kept_texts.append("")
                        continue
                    body, mask = spaced[lo:hi + 1].copy(), inside[lo:hi + 1].copy()
                    mask[-1] = False  # belongs to the next text
                    body[ends - lo] = 32
                    mask[ends - lo] = True
                    kept_texts.append(body[mask][:-1].tobytes().decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(counts.astype(np.int64)),
                     pa.array(removed.astype(np.int64)), pa.array(kept_texts, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"])
    return cut


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    Takes doc_id and text; returns doc_id, n_words, n_removed and kept, the
    remaining words joined by single spaces. Windows are judged on the texts
    as given, not on what is left of them.

    A null text has no words, and texts shorter than a window stay whole. A
    doc_id names one document: rows repeated under it are copies of each
    other and keep the same words. Documents without a doc_id have no place
    in the order and stay whole.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return (docs.select("doc_id", "text").join(spans, "doc_id", "left")
            .mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept string"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document of the corpus, with a digest of what is kept."""
    kept = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
