"""The distributed fit of token weights: what reaches the driver, and the same weights from any number of parts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer

from postlens.operators import token_regression
from postlens.operators.training import train_weight_table

SCHEMA = "id long, label double, words array<string>"


def test_weights_larger_than_the_drivers_result_limit(spark):
    rows = spark.createDataFrame([(i, float(i % 5), [f"t{i}x{k}" for k in range(200)]) for i in range(300)], SCHEMA)
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "1m")  # the weights alone are 2.4 MB
    try:
        table = train_weight_table(rows, max_iter=3)
        assert table.count() == 60_001
    finally:
        conf.set("spark.driver.maxResultSize", before)


def test_weights_of_several_parts_are_those_of_one_regression(spark, monkeypatch):
    words = ["good", "fine", "bad", "worse", "so", "it", "is", "we", "you", "they"]
    # made-up texts: some without words, with repeated words, under disagreeing labels, and none of class 1
    texts = [(i, float((0, 2, 3, 4)[(i * i + i // 7) % 4]), [words[(i * k + k * k) % 10] for k in range(i % 6)]) for i in range(200)]
    rows = spark.createDataFrame([*texts, (0, 4.0, [])], SCHEMA)
    monkeypatch.setattr(token_regression, "PART_TOKENS", 250)
    found = {r.token: r[1:] for r in train_weight_table(rows).collect()}
    counts = CountVectorizer(inputCol="words", outputCol="features").fit(rows)
    known = LogisticRegression(family="multinomial", regParam=0.001, maxIter=300, tol=1e-10, standardization=False).fit(
        counts.transform(rows))
    assert found.keys() == {"", *counts.vocabulary}
    for token, weights in zip(counts.vocabulary, known.coefficientMatrix.toArray().T * 1000, strict=True):
        assert all(abs(found[token][c] - weights[c]) <= 2 for c in (0, 2, 3, 4)), token
    assert found[""][1] == -1_000_000
