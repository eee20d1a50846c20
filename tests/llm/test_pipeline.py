"""The corpus pipeline from end to end, on made-up documents with planted cases."""

import random

import corpus_pipeline
from tests.llm.rows import prose

JUNK = "BUY!!! $$$ >>> CLICK NOW!!! ||| WIN $$$ FREE!!! ### @@@ !!!"


def test_planted_documents(spark, tmp_path):
    leak = prose(900, 30)
    texts = {i: prose(i, 150 + i % 40) for i in range(120)}
    texts |= {200 + i: f"{JUNK} {random.Random(i).random()} " * 12 for i in range(60)}
    texts |= {300: texts[3], 301: texts[4] + " end", 302: prose(302, 80) + " " + leak + " " + prose(303, 80),
              303: prose(304, 100) + " password = hunter2hunter2 " + prose(305, 100)}  # a made-up password
    rows = [(i, t, "xx", f"s{i % 3}", len(t)) for i, t in texts.items()]
    docs = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, docs).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 200 or i >= 300), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, leak), (1, "ka")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    seen, table = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path)).checkpoint()
        seen[name] = {r.doc_id: r.text for r in table.collect()}
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    good, single, clean, masked = seen.values()
    assert set(good) == {i for i in texts if not 200 <= i < 300}
    assert set(single) == set(good) - {300, 301}
    assert set(clean) == set(single) - {302}
    assert set(masked) == set(clean) and "hunter2" not in masked[303]
    assert all(masked[i] == texts[i] for i in masked if i != 303)
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in final.collect()} <= set(masked)
