"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language recognises every substring
of it. A text is cut greedily into the longest phrases that the automaton
knows; the fewer phrases per letter a language needs, the closer its text. A
long sample knows longer phrases, but it takes more to say which one is meant,
so phrases are weighed by the logarithm of their sample's length. The automata run as one sparse table over many stretches of text at once, in which
every letter of the samples counts, whatever its script.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.stored import stored
from postlens.llm.textblocks import BLOCK_BYTES
from postlens.session import table_path

UNKNOWN = "und"
#: A language's automaton is built from at most this many characters, in pieces from all over its texts.
SAMPLE_CHARS = 24_000
PIECE_CHARS = 480
STRETCH = 512


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept out of training: a fifth by doc_id, and those without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-case letters, each run of other characters as one 0."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(_LETTER[codes], codes, 0)
    return codes[(codes != 0) | np.append(True, codes[:-1] != 0)]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the least automaton that knows every substring; state 0 starts."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        state, last = last, new
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = links[state]
        if state < 0:
            continue
        target = moves[state][symbol]
        if lengths[target] == lengths[state] + 1:
            links[new] = target
            continue
        copy = len(moves)
        moves.append(dict(moves[target]))
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[new] = copy
        while state >= 0 and moves[state].get(symbol) == target:
            moves[state][symbol] = copy
            state = links[state]
    return moves


def _packed(moves: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transitions in one table: the move of a state by a symbol is at (offset of the state + symbol) modulo its size.

    Returns the offsets, and the owner and the next state of every place. The
    table has a place free for each one taken, and more places than symbols.
    """
    size = 1 << (2 * sum(map(len, moves))).bit_length()
    offsets, owner, following = np.zeros(len(moves), np.int32), [-1] * size, [0] * size
    at = 0
    for state in sorted(range(len(moves)), key=lambda x: -len(moves[x])):
        known = moves[state]
        while any(owner[(at + symbol) % size] >= 0 for symbol in known):
            at += 1
        offsets[state] = at % size
        for symbol, target in known.items():
            owner[(at + symbol) % size], following[(at + symbol) % size] = state, target
    return offsets, np.array(owner, np.int32), np.array(following, np.int32)


class LanguageModel:
    """Automata of all languages in one table.

    Symbol 0 is a gap between words, each letter of the samples has its own,
    and the last one is any letter that the samples lack.
    """

    def __init__(self, samples: dict[str, list[np.ndarray]]):
        letters = np.unique(np.concatenate([x for s in samples.values() for x in s] or [np.zeros(0, np.uint32)]))
        letters = letters[letters != 0]
        self.number = np.where(_LETTER, len(letters) + 1, 0).astype(np.int32)
        self.number[letters] = np.arange(1, len(letters) + 1)
        self.languages = sorted(samples)
        moves: list[dict[int, int]] = []
        roots, lengths = [], []
        for language in self.languages:
            first, sample = len(moves), np.concatenate(samples[language])
            roots.append(first)
            lengths.append(len(sample))
            moves += [{symbol: first + target for symbol, target in known.items()}
                      for known in suffix_automaton(self.number[sample].tolist())]
        #: What a phrase costs by language: its place in the sample, and the letter at which it ends.
        self.costs = np.log(np.array(lengths, dtype=float) + 1) + np.log(len(letters) + 2)
        self.roots = np.array(roots, dtype=np.int32)
        #: State by symbol and language after the first symbol of a phrase.
        self.begin = np.repeat(self.roots[None, :], len(letters) + 2, axis=0)
        for k, root in enumerate(roots):
            self.begin[list(moves[root]), k] = list(moves[root].values())
        self.offsets, self.owner, self.following = _packed(moves)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs in each language; a letter that a language lacks costs two."""
        lengths = np.array([len(x) for x in texts])
        symbols = self.number[np.concatenate(texts)]
        parts = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(texts)), parts)
        within = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
        starts = np.repeat(np.cumsum(lengths) - lengths, parts) + within
        sizes = np.minimum(lengths[owner] - within, STRETCH)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        states = np.repeat(self.roots[None, :], len(order), axis=0)
        ends = np.ones(states.shape, dtype=np.int32)
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
        for step, n in enumerate(active.tolist()):
            symbol, state = symbols[starts[:n] + step], states[:n]
            place = self.offsets[state] + symbol[:, None] & len(self.owner) - 1
            over = self.owner[place] != state
            begin = self.begin[symbol]
            ends[:n] += over * (1 + (begin == self.roots))
            states[:n] = np.where(over, begin, self.following[place])
        total = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        np.add.at(total, owner[order], ends)
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text, and its share of the likelihood by code length."""
        letters = [_letters(t or "") for t in texts]
        named, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = [i for i, x in enumerate(letters) if x.any()]
        if rows and self.languages:
            needed = self.phrases([letters[i] for i in rows]) * self.costs
            best = needed.argmin(axis=1)
            scores[rows] = 1 / np.exp(needed.min(axis=1, keepdims=True) - needed).sum(axis=1)
            for i, k in zip(rows, best.tolist(), strict=True):
                named[i] = self.languages[k]
        return named, scores


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Build a model from (doc_id, lang, text) rows.

    A hash of doc_id and place picks pieces of PIECE_CHARS characters from all
    over the texts of a language, until they have SAMPLE_CHARS characters. A
    language with fewer characters, be it in one document, gives all of them.
    """
    known = labelled.where("lang is not null and text <> ''")
    pieces = F.ceil(F.length("text") / PIECE_CHARS)
    # twice as many as needed, so that chance leaves no sample short
    shares = stored(known.groupBy("lang").agg((F.lit(2.0 * SAMPLE_CHARS / PIECE_CHARS) / F.sum(pieces)).alias("share")),
                    "language-shares")

    def drawn(piece: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64("doc_id", piece), 11) / float(1 << 53)

    picked = F.filter(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda i: drawn(i) < F.col("share"))
    texts = F.transform(picked, lambda i: F.struct(
        drawn(i).alias("drawn"), F.substring(F.col("text"), (i * PIECE_CHARS + 1).cast("int"), F.lit(PIECE_CHARS)).alias("text")))
    rows = (known.join(shares, "lang").select("lang", F.explode(texts).alias("piece"))
            .orderBy("lang", "piece").select("lang", "piece.text").toLocalIterator())
    samples: dict[str, list[np.ndarray]] = {}
    for lang, text in rows:
        own = samples.setdefault(lang, [])
        if sum(map(len, own)) < SAMPLE_CHARS:
            own.append(np.append(_letters(text), np.uint32(0)))
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document: doc_id, lang_pred and score, from 0 to 1.

    Null texts and texts without a letter are "und" with score 0, as is
    everything if the model knows no language. Ties go to the first language
    in code-point order. Only the text is looked at, all of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, scores, held, size = [], [], [], 0
            texts = batch.column("text").to_pylist()
            for i, text in enumerate(texts):
                held.append(text)
                size += len(text or "")
                if size >= BLOCK_BYTES or i + 1 == len(texts):
                    languages, score = shared.value.predict(held)
                    named += languages
                    scores.append(score)
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(named, pa.string()),
                                              pa.array(np.concatenate([*scores, np.zeros(0)]))],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document of the corpus, learned from four fifths of its labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_languages(docs.where(~held_out()).select("doc_id", "lang", "text"))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
