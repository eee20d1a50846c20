"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, row string, bucket int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "sa", "po") for b in ("n", "r", "vel", "dim", "st", "ga", "fu")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, sources=None):
    """Documents from texts, with extra columns whose names operators might use themselves."""
    rows = [(i, t, None, sources[i] if sources else None, len(t or ""), 7, "x", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "  \n\t ", "a", "a", "é ö 漢字", "x" * 300_000, prose(1, 30_000)]
