"""Learning the sentiment weight table from human labels.

The scorer adds one weight per token occurrence of the last sentence and a
bias per class, then takes the largest class: exactly a multinomial
logistic regression over token counts. So the table is learned as one over
the last-sentence tokens, and the weights become integer milli-logits. They
stay on the executors, during the fit and after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import last_sentence, sentence_words
from postlens.operators.sentiment import N_CLASSES, WEIGHTS
from postlens.operators.token_regression import fit
from postlens.session import ensure_checkpoint_dir

# Bias given to a class that no training row carries, so it is never chosen.
ABSENT_CLASS_BIAS = -1_000_000


def training_rows(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, label, words)``: labelled posts with their last-sentence tokens.

    Identical label rows count once; skipped (null) labels and labels of
    unknown posts are left out; disagreeing annotators all count.
    """
    rows = labels.where(F.col("label").isNotNull()).dropDuplicates()
    words = posts.select("id", sentence_words(last_sentence("text")).alias("words"))
    return rows.join(words, rows["post_id"] == words["id"]).select(
        "id", F.col("label").cast("double").alias("label"), F.coalesce("words", F.array().cast("array<string>"))
        .alias("words"))


def train_weight_table(rows: DataFrame, reg_param: float = 0.001, max_iter: int = 300) -> DataFrame:
    """Fit the model and return ``(token, w0..w4)`` plus a ``""`` row of biases.

    Every distinct token of the rows gets a weight.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    classes = sorted(int(r["label"]) for r in rows.select("label").distinct().collect())
    if not classes or not 0 <= classes[0] <= classes[-1] < N_CLASSES:
        raise ValueError(f"training needs rows, with labels from 0 to {N_CLASSES - 1}")

    def milli_logits(row: tuple) -> tuple:
        token, weights = row
        # classes no training row carries are missing from the fit: weight 0, bias never chosen
        found = [0 if token else ABSENT_CLASS_BIAS] * N_CLASSES
        for c, w in zip(classes, weights, strict=True):
            found[c] = round(float(w) * 1000)
        return token, *found

    schema = "token string, " + ", ".join(f"{w} int" for w in WEIGHTS)
    return spark.createDataFrame(fit(rows, classes, reg_param, max_iter).map(milli_logits), schema).checkpoint()
