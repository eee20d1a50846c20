"""Groups of words that differ by one letter, such as a word and its misspellings.

Take the words as paths in two tries, one from their first letter on and one
from their last letter back. At each letter a word passes a pair of nodes: the
one before the letter in the first trie and the one after it in the second.
Two words that pass the same pair differ in that letter alone. A pair of nodes
that meet between two letters is a whole word; if another word passes that
pair by skipping a letter, it has one letter more. So equi-joins of integer
pairs find exactly the words within one edit, and no two words are compared.

A trie node's number is a hash of the letters on its path, which every task
can work out from the word alone. Words that are joined by a chance collision
are told apart at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.stored import stored
from postlens.llm.textblocks import mix, range_hashes

WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_USES = 5
#: A word is a variant of a near word that is used this many times as often.
TIMES_AS_OFTEN = 5

_LETTER_BASE = 0xD1342543DE82EF95
_BLOCK_LETTERS = 1 << 20


def words_in(docs: DataFrame) -> DataFrame:
    """Every word of the documents as (doc_id, word): runs of Latin letters, A to Z in lower case.

    A null or empty text has no words; a repeated word comes once per use.
    """
    low = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
            .select("doc_id", low.alias("word")))


def frequent_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """Distinct words (word, n) that are long and frequent enough."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_uses))


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (head, tail, skips, place, id): the pairs of trie nodes that each word passes."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        ends = np.cumsum(sizes)
        at = 0
        while at < len(words):
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + _BLOCK_LETTERS, side="right")))
            letters = np.frombuffer("".join(words[at:end]).encode("utf-32-le"), dtype=np.uint32)
            values = mix(letters.astype(np.uint64) + np.uint64(1))
            first = np.append(0, np.cumsum(sizes[at:end]))
            for skips in (1, 0):
                # letter i is skipped, or the word is cut before letter i
                cuts = sizes[at:end] + 1 - skips
                owner = np.repeat(np.arange(end - at), cuts)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts) + first[owner]
                head = range_hashes(values, first[owner], place, _LETTER_BASE)
                tail = range_hashes(values, place + skips, first[owner + 1], _LETTER_BASE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(head.view(np.int64)), pa.array(tail.view(np.int64)), pa.array(np.full(len(owner), skips == 1)),
                     pa.array((place - first[owner]).astype(np.int32)), batch.column("id").take(pa.array(owner + at))],
                    names=["head", "tail", "skips", "place", "id"])
            at = end


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter.

    Takes distinct words (id, word, n); returns (id, near, near_n), each pair
    in both directions. At most one word per letter of the alphabet passes a
    pair of nodes by skipping, so no pair is crowded. Only numbers are
    joined; a word's letters are looked at again once per near word.
    Both sides are sorted and merged: a word has many more nodes than the
    size of its table tells, too many to be gathered and broadcast.
    """
    passed = words.select("id", "word").mapInArrow(_node_pairs, "head long, tail long, skips boolean, place int, id long")
    other = passed.select("head", "tail", F.col("skips").alias("also_skips"), F.col("id").alias("near_id"))
    pairs = (passed.join(other.hint("merge"), ["head", "tail"])
             .where((F.col("skips") | F.col("also_skips")) & (F.col("id") != F.col("near_id")))
             .groupBy("id", "near_id").agg(F.min("place").alias("place")))
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))

    def rest(word: str, other: str) -> Column:
        """What follows the place where the words differ; the longer word skips a letter there, equally long ones both do."""
        skipped = (F.length(word) >= F.length(other)).cast("int")
        return F.substring(word, F.col("place") + 1 + skipped, F.length(word))

    same = F.substring("word", F.lit(1), F.col("place")) == F.substring("near", F.lit(1), F.col("place"))
    return (pairs.join(near.hint("merge"), "near_id").join(words.select("id", "word").hint("merge"), "id")
            .where(same & (rest("word", "near") == rest("near", "word"))).select("id", "near", "near_n"))


def spelling_forms(words: DataFrame) -> DataFrame:
    """Name for each word the more frequent spelling it is a variant of.

    Takes distinct words (word, n), at least one letter long. Adds n_near,
    the number of near words; form, the most frequent near word (of equals
    the first in code-point order) if it is used TIMES_AS_OFTEN times as
    often, else null, with its uses as form_n; and root, where following the
    forms from word to word ends.
    """
    # ids stay the same because the table is written before it is used
    words = stored(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "spelling-words")
    best = (near_words(words).groupBy("id")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    leads = -F.col("best.less") >= TIMES_AS_OFTEN * F.col("n")
    found = stored(words.join(best.hint("merge"), "id", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(leads, F.col("best.near")).alias("form"),
                           F.when(leads, -F.col("best.less")).alias("form_n")), "spelling-forms")
    # uses grow at every step, so a chain has few steps; each pass doubles the steps taken
    step = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        taken = stored(step.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "spelling-roots")
        step = taken.select("word", "root")
        if taken.where("moved").isEmpty():
            return found.join(step.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
