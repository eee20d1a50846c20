"""Benchmark decontamination by pigeonhole edit matching.

A test item that may differ in k edits is split into k + 1 pieces: a copy with
at most k edits holds one of the pieces unchanged. An automaton finds all
pieces in one pass over a text, and Myers' bit-parallel edit distance verifies
the passage around each hit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import table_path

#: Edits allowed per character of a test item.
EDIT_RATE = 0.08
#: Characters of the test items that are searched for in one pass.
BLOCK_CHARS = 2_000_000
#: Test items below this length also occur by chance and prove no leak.
PROOF_CHARS = 25


def plain(text: str | None) -> str:
    """Lower-case text with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """Cut an item into edits + 1 pieces of about equal length, with their offsets."""
    bounds = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


class Item:
    """A test item prepared for approximate search."""

    def __init__(self, item_id: int, text: str, rate: float):
        self.item_id, self.text, self.size = item_id, text, len(text)
        self.edits = int(self.size * rate)
        self.places: dict[str, int] = {}
        for i, c in enumerate(text):
            self.places[c] = self.places.get(c, 0) | 1 << i

    def distance(self, passage: str) -> int:
        """Least edit distance between the item and any part of the passage."""
        full, high = (1 << self.size) - 1, 1 << self.size - 1
        up, down, score = full, 0, self.size
        best = score
        for c in passage:
            equal = self.places.get(c, 0)
            vertical = equal | down
            level = ((equal & up) + up ^ up) | equal
            more, less = down | ~(level | up) & full, up & level
            if more & high:
                score += 1
            elif less & high:
                score -= 1
                best = min(best, score)
            more, less = more << 1 & full, less << 1 & full
            up, down = less | ~(vertical | more) & full, more & vertical
        return best


class ItemSearch:
    """All pieces of a block of test items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items = [Item(i, text, rate) for i, text in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(self.items):
            for offset, piece in pieces(item.text, item.edits):
                found.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """Distance by item number of the items that the plain text holds."""
        found: dict[int, int] = {}
        # a passage verified for one start covers the next few starts, but none before it
        tried: dict[int, int] = {}
        tried_by_piece: dict[tuple[int, int], int] = {}
        for end, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                item, start = self.items[number], end + 1 - length - offset
                if (found.get(number) == 0 or 0 <= start - tried.get(number, -math.inf) <= item.edits
                        or start - tried_by_piece.get((number, offset), -math.inf) <= item.edits):
                    continue
                if not item.edits and (text[max(start - 1, 0):start].isalnum() or text[end + 1:end + 2].isalnum()):
                    continue  # an item without room for edits counts as whole words only
                if text.startswith(item.text, max(start, 0)):
                    found[number] = 0
                    continue
                slack = 2 * item.edits
                tried[number] = tried_by_piece[number, offset] = start
                distance = item.distance(text[max(start - item.edits, 0):start + item.size + slack])
                if distance <= item.edits:
                    found[number] = min(distance, found.get(number, distance))
        return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Test items in blocks of bounded size, each searched for in one pass.

    The blocks travel with the plan, so all test items pass through the
    Spark driver. Their number doesn't grow with the documents.
    """
    held, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        text = plain(text)
        if not text:
            continue
        if held and size + len(text) > BLOCK_CHARS:
            yield held
            held, size = [], 0
        held.append((item_id, text))
        size += len(text)
    yield held


def leaked_items(docs: DataFrame, items: DataFrame, rate: float = EDIT_RATE) -> DataFrame:
    """Test items found in documents: doc_id, item_id and distance, the edits between them.

    Takes docs (doc_id, text) and items (item_id, text). Case and runs of
    white space do not count. An item may differ by rate edits per character,
    rounded down, so very short items must occur exactly, as whole words. Null and empty
    texts and items match nothing; repeated rows are reported as often as
    they are given.
    """
    found = None
    for block in _blocks(items):
        def search(batches: Iterator[pa.RecordBatch], block: list[tuple[int, str]] = block) -> Iterator[pa.RecordBatch]:
            index = ItemSearch(block, rate) if block else None
            for batch in batches:
                rows = [(doc_id, index.items[number].item_id, distance)
                        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                        if index and text for number, distance in index.matches(plain(text)).items()]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.int32()), strict=True)], names=["doc_id", "item_id", "distance"])

        part = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, distance int")
        found = part if found is None else found.union(part)
    return found


def clean_documents(docs: DataFrame, items: DataFrame, rate: float = EDIT_RATE) -> DataFrame:
    """Documents that hold no test item, with their columns as they are.

    Items shorter than PROOF_CHARS cost no document its place.
    """
    items = items.where(F.length(F.trim(F.regexp_replace("text", r"\s+", " "))) >= PROOF_CHARS)
    clean = docs
    for block in _blocks(items):
        def keep(batches: Iterator[pa.RecordBatch], block: list[tuple[int, str]] = block) -> Iterator[pa.RecordBatch]:
            index = ItemSearch(block, rate) if block else None
            for batch in batches:
                yield batch.filter(pa.array([not (index and text and index.matches(plain(text)))
                                             for text in batch.column("text").to_pylist()], pa.bool_()))

        clean = clean.mapInArrow(keep, docs.schema)
    return clean


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents of the corpus hold, exactly or with few edits."""
    return leaked_items(spark.read.parquet(table_path(data_dir, "documents")),
                        spark.read.parquet(table_path(data_dir, "benchmark")))
