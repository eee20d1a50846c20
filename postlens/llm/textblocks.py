"""Words and word n-grams of Arrow text columns as numpy arrays.

A word is a run of characters other than space and the controls 0x09 to
0x0D. Hashes are 64-bit; a text column is handled in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers_of(base: int, n: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        held[0] = 1
        held = _powers[base] = np.cumprod(held, dtype=np.uint64)
    return held[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each range, from one prefix sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(base, len(values)), out=sums[1:])
    back = _powers_of(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class TextBlock:
    """Consecutive texts: their UTF-8 bytes and, per text, its byte and word ranges."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        self.data = np.frombuffer(body, dtype=np.uint8)[bounds[0]:bounds[-1]] if body else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        inside = ~_IS_SPACE[self.data]
        cut = np.zeros(len(self.data) + 1, dtype=bool)
        cut[self.bounds] = True
        before = np.concatenate([[False], inside]) & ~cut
        after = np.concatenate([inside, [False]]) & ~cut
        self.starts = np.flatnonzero(inside & ~before[:-1])
        self.ends = np.flatnonzero(inside & ~after[1:]) + 1
        #: words of text i are first[i] to first[i + 1]
        self.first = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def word_hashes(self) -> np.ndarray:
        return range_hashes(_BYTE_VALUES[self.data], self.starts, self.ends, _BYTE_BASE)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n words inside one text."""
        words = self.word_hashes()
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.arange(len(words))
        at = at[at + n <= last]
        return at, range_hashes(words, at, at + n, _WORD_BASE)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-word shingles, text after text, and each text's range.

        A text of fewer than n words has one shingle, all its words; a text
        without words has none.
        """
        words = self.word_hashes()
        counts = np.diff(self.first)
        per_text = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(per_text)])
        at = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], per_text)
        end = np.minimum(at + n, np.repeat(self.first[1:], per_text))
        return range_hashes(words, at, end, _WORD_BASE), bounds


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Cut a text column into blocks of at most block_bytes, longer texts alone.

    Yields the row number of each block's first text with the block.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + block_bytes, side="right")))
        yield at, TextBlock(texts.slice(at, end - at))
        at = end


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut batches sorted by key so that rows of one key come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        if held and keys[0] != held[-1].column(key)[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
