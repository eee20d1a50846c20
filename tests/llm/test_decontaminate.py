import re

from hypothesis import example, given, settings
from hypothesis import strategies as st

from postlens.llm import decontaminate as dc
from tests.llm.rows import ODD, prose, table


def least_distance(item, text):
    """Edit distance to the closest part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=40))
def test_bit_parallel_distance(item, text):
    assert dc.Item(0, item, 0).distance(text) == least_distance(item, text)


@settings(max_examples=300, deadline=None)
@example("bbbbbb", "bbabbb", 0.25)
@given(st.text("ab", min_size=4, max_size=14), st.text("ab", max_size=40), st.sampled_from([0.1, 0.25]))
def test_search_misses_no_close_copy(item, text, rate):
    found = dc.ItemSearch([(0, item)], rate).matches(text)
    if int(len(item) * rate):
        assert (0 in found) == (least_distance(item, text) <= int(len(item) * rate))
    else:
        assert (0 in found) == bool(re.search(rf"(?<![ab]){item}(?![ab])", text))


def test_leaks_and_clean_documents(spark):
    items = [prose(50, 25), prose(51, 25), None, ""]
    edited = items[0].replace(" ", "\n ", 3).upper()[:-3] + "xyz"
    texts = [*ODD, prose(1, 50) + " " + items[0] + " " + prose(2, 9), edited, prose(3, 80), items[1][:60]]
    docs = table(spark, texts)
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    n = len(ODD)
    found = {(r.doc_id, r.item_id): r.distance for r in dc.leaked_items(docs, tests).collect()}
    assert set(found) == {(n, 0), (n + 1, 0)} and found[n, 0] == 0 < found[n + 1, 0] <= 3
    clean = dc.clean_documents(docs, tests)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i in range(len(texts)) if i not in (n, n + 1)]
    assert dc.leaked_items(docs, tests.limit(0)).count() == 0
    assert dc.clean_documents(docs.limit(0), tests).count() == 0


def test_short_items_match_whole_words_and_cost_no_document(spark):
    docs = table(spark, ["Yesterday, oh", "He said YES.", "yes", "eyes", "no  yes"])
    items = spark.createDataFrame([(0, "Yes"), (1, " ")], "item_id long, text string")
    assert sorted(r.doc_id for r in dc.leaked_items(docs, items).collect()) == [1, 2, 4]
    assert dc.clean_documents(docs, items).count() == 5
