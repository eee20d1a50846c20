"""Column expressions shared by the operators."""

from postlens.functions.formatting import itemset_label, percent_text, trend_message
from postlens.functions.text import (
    HASHTAG_PATTERN,
    distinct_sorted,
    is_prefixed_token,
    last_sentence,
    pack_tags,
    regex_hashtags,
    sentence_words,
    space_tokens,
    unpack_tags,
)

__all__ = [
    "HASHTAG_PATTERN", "distinct_sorted", "is_prefixed_token", "itemset_label",
    "last_sentence", "pack_tags", "percent_text", "regex_hashtags", "sentence_words",
    "space_tokens", "trend_message", "unpack_tags",
]
