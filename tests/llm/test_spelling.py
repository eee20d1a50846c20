from collections import Counter

from postlens.llm import spelling as sp
from tests.llm.rows import table


def expected(uses):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    form, rows = {}, {}
    for word, n in uses.items():
        others = [w for w in uses if near(w, word)]
        best = min(others, key=lambda w: (-uses[w], w), default=None)
        form[word] = best if best and uses[best] >= 5 * n else None
        rows[word] = [n, len(others), form[word], uses[best] if form[word] else None]
    for word, row in rows.items():
        root = word
        while form[root]:
            root = form[root]
        row.append(root)
    return {w: tuple(r) for w, r in rows.items()}


def forms(spark, uses):
    words = spark.createDataFrame([(w, n, "x") for w, n in uses.items()], "word string, n long, form string")
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in sp.spelling_forms(words).collect()}


def test_forms_match_all_pairs(spark):
    base = ["letters", "lettters", "leters", "lettres", "çafetière", "cafetière", "cafetiere", "aabb", "aab", "aaab", "ab", "b",
            "é", "漢字漢", "漢字", "x" * 2000, "x" * 1999, "x" * 1999 + "y"]
    uses = {w: 7 ** (i % 4) for i, w in enumerate(base)}
    # a chain of forms, and equally frequent ones
    uses |= {"stone": 3125, "stonn": 625, "stnnn": 125, "snnnn": 25, "nnnnn": 5, "bare": 50, "care": 50, "dare": 10}
    assert forms(spark, uses) == expected(uses)


def test_many_words_that_share_all_but_one_letter(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    uses = {f"w{a}rd{b}": 1 + (i * j) % 40 for i, a in enumerate(letters) for j, b in enumerate(letters)}
    assert forms(spark, uses) == expected(uses)


def test_words_of_texts(spark):
    docs = table(spark, ["Straße ÉCOLE école, don't", None, "", "漢字 123", "a×b " * 3])
    found = Counter((r.doc_id, r.word) for r in sp.words_in(docs).collect())
    assert found == {(0, "straße"): 1, (0, "École"): 1, (0, "école"): 1,
                     (0, "don"): 1, (0, "t"): 1, (4, "a×b"): 3}
    frequent = sp.frequent_words(sp.words_in(table(spark, ["Letter"] * 5 + ["letters"] * 4 + ["words"] * 9)))
    assert [tuple(r) for r in frequent.collect()] == [("letter", 5)]


def test_no_words(spark):
    assert forms(spark, {}) == {}


def test_very_long_words(spark):
    uses = {"x" * 300_000: 50, "x" * 299_999: 5, "y" * 200_000: 1}
    got = forms(spark, uses)
    assert [got[w][2:] for w in uses] == [(None, None, "x" * 300_000), ("x" * 300_000, 50, "x" * 300_000), (None, None, "y" * 200_000)]


def test_no_table_of_words_is_broadcast(spark):
    words = spark.createDataFrame([(0, "letters", 50), (1, "leters", 5)], "id long, word string, n long")
    forms = sp.spelling_forms(words.select("word", "n"))
    for found in (sp.near_words(words), forms):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
