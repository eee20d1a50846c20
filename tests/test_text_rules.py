"""Text rules against a plain Python statement of them, on generated texts.

The texts are random mixes of letters, sentence marks, white space, quotes
and tag and mention signs, so sentence breaks, blank pieces and glued
punctuation all occur.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.functions.text import last_sentence, regex_hashtags, sentence_words, space_tokens

ALPHABET = "abZ.!? \t\n\r'é#@_9"


def expected(text):
    pieces = re.split(r"[.!?]+[ \t\r\n]+", text)
    non_blank = [p for p in pieces if re.search(r"[^ \t\n\x0b\f\r]", p)]
    last = non_blank[-1] if non_blank else None
    words = re.findall(r"[a-z']+", last.lower()) if last is not None else None
    return (last, words, text.split(" "), re.findall(r"#[A-Za-z0-9_]+", text))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=50, max_size=50))
def test_text_rules_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    sentences = df.select("i", last_sentence("text").alias("s"), space_tokens("text").alias("t"),
                          regex_hashtags("text").alias("h"))
    got = {r["i"]: (r["s"], r["w"], r["t"], r["h"])
           for r in sentences.select("i", "s", sentence_words("s").alias("w"), "t", "h").collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected(text), repr(text)
