"""Document fingerprints as invertible Bloom lookup sketches.

A text is cut into short paragraphs: at line ends, and within a line after
words that a hash picks, so that an edit moves only the cuts beside it. Each
paragraph's digest is added to three cells of a sketch. Subtracting the
sketches of two texts leaves the digests in which they differ, and peeling
cells with a single digest recovers them. If peeling gets stuck, both sketches
are made twice as large.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.textblocks import TextBlock, mix, range_hashes, text_blocks

#: Cells of a fingerprint; larger sketches are only made to compare.
CELLS = 24
#: Words of a paragraph within a line, on average.
PARAGRAPH_WORDS = 4
_PARAGRAPH_BASE = 0xFF51AFD7ED558CCD | 1


class Digests:
    """Paragraph digests of several texts: digests of text i are bounds[i] to bounds[i + 1]."""

    def __init__(self, block: TextBlock):
        words = block.word_hashes()
        lines = np.append(0, np.cumsum(block.data == 10))
        cut = words % np.uint64(PARAGRAPH_WORDS) == 0
        cut[:-1] |= lines[block.starts[1:]] != lines[block.starts[:-1]]
        cut[block.first[1:][np.diff(block.first) > 0] - 1] = True
        ends = np.flatnonzero(cut) + 1
        starts = np.append(0, ends[:-1])[:len(ends)]
        self.bounds = np.searchsorted(ends, block.first, side="right")
        self.owner = np.repeat(np.arange(len(block)), np.diff(self.bounds))
        found = range_hashes(words, starts, ends, _PARAGRAPH_BASE)
        # a repeated paragraph counts again, under a digest of its own
        order = np.lexsort((found, self.owner))
        same = np.append(False, (np.diff(self.owner[order]) == 0) & (found[order][1:] == found[order][:-1]))[:len(order)]
        at = np.arange(len(order))
        times = at - np.maximum.accumulate(np.where(same, 0, at))
        self.values = np.empty_like(found)
        self.values[order] = mix(found[order] + times.astype(np.uint64))

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Digests of some texts and the position in rows that each belongs to."""
        sizes = (self.bounds[1:] - self.bounds[:-1])[rows]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.values[np.repeat(self.bounds[rows], sizes) + within], np.repeat(np.arange(len(rows)), sizes)


class Sketches:
    """One sketch per text; each cell sums its digests, their check values and their number."""

    def __init__(self, texts: int, cells: int):
        self.texts, self.cells = texts, cells
        self.count = np.zeros(texts * cells, dtype=np.int64)
        self.digest, self.check = (np.zeros(texts * cells, dtype=np.uint64) for _ in range(2))

    def add(self, digests: np.ndarray, owner: np.ndarray, sign: np.ndarray | int = 1) -> None:
        third = self.cells // 3
        signs = np.broadcast_to(np.asarray(sign, dtype=np.int64), digests.shape)
        factor = signs.view(np.uint64) if signs.flags.c_contiguous else signs.astype(np.uint64)
        check = mix(digests ^ np.uint64(0xA5A5A5A5))
        for i in range(3):
            place = (mix(digests + np.uint64(i)) % np.uint64(third)).astype(np.int64)
            cell = owner * self.cells + i * third + place
            np.add.at(self.count, cell, signs)
            np.add.at(self.digest, cell, digests * factor)
            np.add.at(self.check, cell, check * factor)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digests left in subtracted sketches, their texts, and which texts were recovered in full."""
        found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        while True:
            single = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[single]
            digest = self.digest[single] * sign.astype(np.uint64)
            right = mix(digest ^ np.uint64(0xA5A5A5A5)) * sign.astype(np.uint64) == self.check[single]
            owner, digest, sign = single[right] // self.cells, digest[right], sign[right]
            if not len(owner):
                break
            order = np.lexsort((digest, owner))
            fresh = np.append(True, (np.diff(owner[order]) != 0) | (digest[order][1:] != digest[order][:-1]))
            order = order[fresh]
            owner, digest, sign = owner[order], digest[order], sign[order]
            self.add(digest, owner, -sign)
            found.append(digest)
            owners.append(owner)
        empty = (self.count == 0) & (self.digest == 0) & (self.check == 0)
        return np.concatenate(found), np.concatenate(owners), empty.reshape(self.texts, self.cells).all(axis=1)

    def encoded(self) -> list[str]:
        """Each sketch as text: counts, digests and the lower half of the check values."""
        rows = np.concatenate([x.reshape(self.texts, -1).view(np.uint8) for x in (
            self.count.astype(np.int32), self.digest, self.check.astype(np.uint32))], axis=1)
        return [base64.b64encode(r.tobytes()).decode() for r in rows]


def differences(a: Digests, b: Digests, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """Digests in which each text of a differs from that of b, and the text of each."""
    rows = np.arange(len(a.bounds) - 1)
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while len(rows):
        left = Sketches(len(rows), cells)
        left.add(*a.of(rows))
        left.add(*b.of(rows), -1)
        digests, owner, full = left.peel()
        found.append(digests[full[owner]])
        owners.append(rows[owner[full[owner]]])
        rows, cells = rows[~full], cells * 2
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order], owners[order]


def fingerprint_versions(rows: DataFrame, versions: Sequence[str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of a text column and of other versions of it, and how alike they are.

    Returns key, fingerprint, and for each version v: v_fingerprint, near_v
    (the paragraphs in common as a share of all, from 0 to 1) and changed_v
    (the digests of the paragraphs that only one of the two has).

    Equal texts have equal fingerprints, and white space within a line does
    not count. A null text is an empty one; two empty texts are alike (1).
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in text_blocks(batch.column(text)):
                own = Digests(block)
                columns = [batch.column(key).slice(at, len(block)), pa.array(_fingerprints(own))]
                for version in versions:
                    other = Digests(TextBlock(batch.column(version).slice(at, len(block))))
                    digests, owner = differences(own, other)
                    total, apart = np.diff(own.bounds) + np.diff(other.bounds), np.bincount(owner, minlength=len(block))
                    ends = np.append(0, np.cumsum(apart)).astype(np.int32)
                    columns += [pa.array(_fingerprints(other)),
                                pa.array(np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0)),
                                pa.ListArray.from_arrays(ends, digests.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [key, "fingerprint", *(x for v in versions for x in (f"{v}_fingerprint", f"near_{v}", f"changed_{v}"))]
    kinds = [rows.schema[key].dataType.simpleString(), "string", *["string", "double", "array<long>"] * len(versions)]
    return rows.select(key, text, *versions).mapInArrow(compare, ", ".join(map(" ".join, zip(names, kinds, strict=True))))


def _fingerprints(digests: Digests) -> list[str]:
    sketch = Sketches(len(digests.bounds) - 1, CELLS)
    sketch.add(digests.values, digests.owner)
    return sketch.encoded()
