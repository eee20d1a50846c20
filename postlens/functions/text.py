"""Column expressions over post text and packed tag strings.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag as the live trend counter sees it: '#' and one or more ASCII
# word characters. Written out rather than as \w so the meaning never
# depends on a regex engine's Unicode flags.
HASHTAG_PATTERN = "#[A-Za-z0-9_]+"

# Sentence boundary for sentiment: a run of '.', '!' or '?' followed by
# spaces, tabs, carriage returns or line feeds.
SENTENCE_BREAK = "[.!?]+[ \\t\\r\\n]+"

# Tokens of a lower-cased sentence that the sentiment lexicon can hold.
WORD_PATTERN = "[a-z']+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unpack_tags(packed) -> Column:
    """``"#a#b"`` -> ``["a", "b"]``; null -> ``[]``; order, case and repeats kept."""
    return F.filter(F.split(F.coalesce(_col(packed), F.lit("")), "#"), lambda t: t != "")


def pack_tags(tags) -> Column:
    """``["a", "b"]`` -> ``"#a#b"``; no tags -> ``""``."""
    return F.array_join(F.transform(F.coalesce(_col(tags), F.array().cast("array<string>")),
                                    lambda t: F.concat(F.lit("#"), t)), "")


def space_tokens(text) -> Column:
    """Pieces of the text split at every single space; empty pieces kept."""
    return F.split(F.coalesce(_col(text), F.lit("")), " ", -1)


def is_prefixed_token(token, prefix: str) -> Column:
    """A token that starts with ``prefix`` and has more than one character."""
    t = _col(token)
    return t.startswith(prefix) & (F.length(t) > 1)


def regex_hashtags(text) -> Column:
    """Every ``#word`` match in the text, in order; null text gives none."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 0),
                      F.array().cast("array<string>"))


def distinct_sorted(tags) -> Column:
    """The distinct tags of an array, sorted in code-point order."""
    return F.array_sort(F.array_distinct(_col(tags)))


def last_sentence(text) -> Column:
    """The last non-blank piece of the text split at sentence breaks, or null."""
    pieces = F.split(F.coalesce(_col(text), F.lit("")), SENTENCE_BREAK, -1)
    non_blank = F.filter(pieces, lambda p: p.rlike("\\S"))
    return F.try_element_at(non_blank, F.lit(-1))


def sentence_words(sentence) -> Column:
    """Lexicon tokens of a sentence: runs of ``[a-z']`` after lower-casing."""
    return F.regexp_extract_all(F.lower(_col(sentence)), F.lit(WORD_PATTERN), 0)
