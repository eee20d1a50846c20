"""Secret scans through a trigram inverted index.

Each rule's regular expression gives a Boolean query over the trigrams that
every match must contain. Blocks of documents are indexed by the trigrams that
some rule asks for; intersecting and uniting postings gives the documents worth
a regex search. A rule without a mandatory trigram searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.textblocks import TextBlock, text_blocks
from postlens.session import table_path


class Rule(NamedTuple):
    """A kind of secret: matches whose group has at least length characters."""

    kind: str
    pattern: str
    length: int
    group: int = 0


#: A private key from its BEGIN line to its END line. Without an END line, it goes to the end of the base64 lines, of
#: which the last may be short. The lines may be quoted or indented, and their breaks written as backslash and n.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\+[nr])*+[A-Za-z-]++:\x20[^\n\\]*+)*+"
    r"(?:(?:\\+[nr]|[^A-Za-z0-9/=\\-]){1,40}[A-Za-z0-9+/]{32,}+={0,2})+"
    r"(?:[\x20\r]*(?:\n|\\+n)[\x20\t>]*[A-Za-z0-9+/]++={0,2}(?=[\x20\t\r]*(?:[\n\\\"'<`]|\Z)))?)?")

RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("private_key", _PRIVATE_KEY, 20),
)

#: A query is a list of clauses that must all hold; a clause is a set of
#: alternatives, each the trigrams that must all occur.
Query = list[frozenset[frozenset[bytes]]]

MOST_STRINGS = 64


def _strings(node: tuple) -> set[str] | None:
    """All strings that a pattern node matches, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 4:
        once = _joined(value[2])
        if once is not None:
            found, power = set(), {""}
            for n in range(value[1] + 1):
                found |= power if n >= value[0] else set()
                power = {a + b for a in power for b in once}
            return found
    return None


def _joined(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that any match of the pattern must contain."""
    clauses: Query = []

    def close(strings: set[str]) -> None:
        texts = [s.lower().encode() for s in strings]
        if min(map(len, texts)) >= 3:
            wanted = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts}
            clauses.append(frozenset(x for x in wanted if not any(y < x for y in wanted)))

    held = {""}
    for node in parser.parse(pattern):
        more = _strings(node)
        if more is not None and len(held) * len(more) <= MOST_STRINGS:
            held = {a + b for a in held for b in more}
            continue
        close(held)
        held = more if more is not None and len(more) <= MOST_STRINGS else {""}
    close(held)
    return clauses


_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8).astype(np.uint32)


class TrigramIndex:
    """Postings of the wanted trigrams in blocks of texts."""

    def __init__(self, wanted: set[bytes]):
        self.wanted = sorted(wanted)
        self.number = np.zeros(1 << 24, dtype=np.uint16)
        for i, t in enumerate(self.wanted, 1):
            self.number[t[0] << 16 | t[1] << 8 | t[2]] = i

    def postings(self, block: TextBlock) -> dict[bytes, np.ndarray]:
        """Rows of the block that contain each wanted trigram, letters in either case."""
        data = _LOWER[block.data]
        found = self.number[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
        at = np.flatnonzero(found)
        rows = np.searchsorted(block.bounds, at, side="right") - 1
        own = at + 3 <= block.bounds[rows + 1]
        pairs = np.unique(found[at[own]].astype(np.int64) << 32 | rows[own])
        numbers, rows = pairs >> 32, pairs & 0xFFFFFFFF
        edges = np.searchsorted(numbers, np.arange(1, len(self.wanted) + 2))
        return {t: rows[edges[i]:edges[i + 1]] for i, t in enumerate(self.wanted)}


def candidates(query: Query, postings: dict[bytes, np.ndarray], n: int) -> np.ndarray:
    """Rows that satisfy a trigram query; all n rows if it asks for nothing."""
    rows = np.arange(n)
    for clause in query:
        either = [np.zeros(0, dtype=np.int64)]
        for trigrams in clause:
            both = rows
            for t in trigrams:
                both = np.intersect1d(both, postings[t], assume_unique=True)
            either.append(both)
        rows = np.unique(np.concatenate(either))
    return rows


def _scanner(rules: tuple[Rule, ...]):
    """Return a function from a text column to (kind number, start, end) lists per row."""
    queries = [trigram_query(r.pattern) for r in rules]
    index = TrigramIndex({t for q in queries for clause in q for alternative in clause for t in alternative})
    searches = [re.compile(r.pattern) for r in rules]

    def scan(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for at, block in text_blocks(texts):
            postings = index.postings(block) if len(block.data) > 2 else dict.fromkeys(index.wanted, np.zeros(0, np.int64))
            bodies = texts.slice(at, len(block)).to_pylist()
            for kind, (rule, query, search) in enumerate(zip(rules, queries, searches, strict=True)):
                for row in candidates(query, postings, len(block)).tolist():
                    for m in search.finditer(bodies[row] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.length:
                            found[at + row].append((kind, m.start(), m.end()))
        return [sorted(x, key=lambda s: (s[1], s[0])) for x in found]
    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: doc_id and spans, an array of (kind, start, end).

    Matches of a rule are leftmost and do not overlap; those too short are
    dropped afterwards. Offsets count code points and the end is exclusive.
    Spans are in order of start, then of the rules. Documents without a
    secret, and null or empty texts, have no spans; each input row gives one.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(rules)
        for batch in batches:
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for k, a, b in row] for row in scan(batch.column("text"))]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, spans array<struct<kind string, start int, end int>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Put a mark in place of every secret; other text, rows and columns stay.

    Overlapping secrets get one mark. A column n_chars, if there is one,
    follows the new length.
    """
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(rules)
        for batch in batches:
            column = batch.schema.get_field_index("text")
            texts = batch.column(column).to_pylist()
            for row, spans in enumerate(scan(batch.column(column))):
                parts, done = [], 0
                for _, start, end in spans:
                    if start >= done:
                        parts += [texts[row][done:start], mark]
                    done = max(done, end)
                if parts:
                    texts[row] = "".join([*parts, texts[row][done:]])
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    clean = docs.mapInArrow(redact, docs.schema)
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
        clean = clean.withColumn("n_chars", length)
    return clean


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets of every document of the corpus."""
    found = find_secrets(spark.read.parquet(table_path(data_dir, "documents")))

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
