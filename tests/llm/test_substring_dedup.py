import re

from postlens.llm.substring_dedup import remove_repeats
from tests.llm.rows import ODD, prose, table


def expected(texts, window=20):
    seen, out = set(), {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        drop = [False] * len(words)
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            if run in seen:
                drop[at:at + window] = [True] * window
            seen.add(run)
        out[i] = (len(words), sum(drop), " ".join(w for w, d in zip(words, drop, strict=True) if not d))
    return out


def test_repeats_match_a_scan_in_order(spark):
    shared, other = prose(100, 45), prose(101, 25)
    texts = [*ODD, shared, prose(1, 10) + " " + shared + " tail", other + "\n" + other, shared + " " + other,
             " ".join(["again"] * 70), prose(100, 19), prose(100, 20)]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(table(spark, texts).repartition(5)).collect()}
    assert found == expected(texts)


def test_repeated_rows_and_missing_ids_stay_whole(spark):
    text = prose(7, 40)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(docs).collect()] == [0, 0, 0]
    assert remove_repeats(docs.limit(0)).count() == 0
