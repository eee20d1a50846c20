"""Five-class sentiment scoring as a table job.

The model is data: a lexicon ``(token, w0..w4)`` of integer milli-logits
and five classes ``(class_id, label, bias)``. A post's sentiment is decided
by its last sentence:

1. split the text at runs of ``.``, ``!`` or ``?`` followed by white space
   and keep the last non-blank piece (none: the sentiment is null);
2. its tokens are the runs of ``[a-z']`` in the lower-cased piece;
3. for each class ``z = bias + sum of the tokens' weights`` (repeats
   count, unknown tokens add nothing);
4. the score is the class with the largest ``z`` (lowest on ties); the
   class percentages are ``floor(100 * softmax(z / 1000) + 0.5)``.

The tokens are exploded with the post id alone and joined to the lexicon;
Spark's size threshold and adaptive execution choose how. The sums are
combined per post map-side, and other columns join the result once. Integer
weights keep the sums independent of row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import last_sentence, sentence_words

N_CLASSES = 5
PCT_COLUMNS = ["pct_very_negative", "pct_negative", "pct_neutral", "pct_positive", "pct_very_positive"]
WEIGHTS = [f"w{i}" for i in range(N_CLASSES)]


@dataclass
class SentimentModel:
    """A lexicon table plus the five class labels and biases."""

    lexicon: DataFrame
    labels: list[str]
    biases: list[int]


def load_model(lexicon: DataFrame, classes: DataFrame) -> SentimentModel:
    """Build a model from a lexicon table and the class table.

    The class table has exactly five rows (ids 0 to 4); only those five
    values reach the driver. The lexicon stays a DataFrame.
    """
    rows = classes.select("class_id", "label", "bias").limit(N_CLASSES + 1).collect()
    by_id = {int(r["class_id"]): r for r in rows}
    if len(rows) != N_CLASSES or sorted(by_id) != list(range(N_CLASSES)):
        raise ValueError("the class table must hold class ids 0 to 4 exactly once")
    lex = lexicon.select("token", *[F.col(w).cast("long").alias(w) for w in WEIGHTS])
    return SentimentModel(lexicon=lex,
                          labels=[by_id[i]["label"] for i in range(N_CLASSES)],
                          biases=[int(by_id[i]["bias"]) for i in range(N_CLASSES)])


def model_from_weight_table(weights: DataFrame, classes: DataFrame) -> SentimentModel:
    """A model from a learned weight table whose ``""`` row holds the biases."""
    base = load_model(weights.where(F.col("token") != ""), classes)
    bias_row = weights.where(F.col("token") == "").limit(1).collect()
    if bias_row:
        base.biases = [int(bias_row[0][w]) for w in WEIGHTS]
    return base


def _argmax_of(z: list[Column], best: Column) -> Column:
    """Index of the first of ``z`` equal to ``best``, the lowest index on ties."""
    expr = F.when(z[0] == best, F.lit(0))
    for i in range(1, len(z)):
        expr = expr.when(z[i] == best, F.lit(i))
    return expr


def score_sentiment(posts: DataFrame, model: SentimentModel, id_col: str = "id",
                    text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Posts (``id`` and ``keep`` columns) with ``score``, ``label`` and five ``pct_*``.

    ``id`` must be unique per row. Sentiment columns are null when the text
    has no sentence.
    """
    keep = [c for c in (keep or []) if c != id_col]
    if keep:
        scored = score_sentiment(posts, model, id_col, text_col)
        return posts.select(id_col, *keep).join(scored, id_col)
    sent = posts.select(F.col(id_col).alias("_sid"), last_sentence(F.col(text_col)).alias("_sentence"))
    tokens = sent.select("_sid", F.col("_sentence").isNotNull().alias("_has"),
                         F.explode_outer(sentence_words("_sentence")).alias("token"))
    weighted = tokens.join(model.lexicon, "token", "left")
    sums = weighted.groupBy("_sid", "_has").agg(
        *[F.coalesce(F.sum(w), F.lit(0)).alias(f"_s{i}") for i, w in enumerate(WEIGHTS)])

    # staged projections keep each expression small: logits, then their
    # maximum, then the class and the softmax percentages
    base = [F.col("_sid"), F.col("_has")]
    logits = sums.select(*base, *[(F.col(f"_s{i}") + F.lit(model.biases[i])).alias(f"_z{i}")
                                  for i in range(N_CLASSES)])
    z = [F.col(f"_z{i}") for i in range(N_CLASSES)]
    with_top = logits.select(*base, *z, F.greatest(*z).alias("_top"))
    expz = with_top.select(*base, *z, *[F.exp((F.col(f"_z{i}") - F.col("_top")) / F.lit(1000.0)).alias(f"_e{i}")
                                        for i in range(N_CLASSES)],
                           _argmax_of([F.col(f"_z{i}") for i in range(N_CLASSES)], F.col("_top")).alias("_best"))
    total = F.col("_e0")
    for i in range(1, N_CLASSES):
        total = total + F.col(f"_e{i}")
    normed = expz.select(*base, "_best", *[(F.col(f"_e{i}") / total).alias(f"_p{i}") for i in range(N_CLASSES)])
    has = F.col("_has")
    labels = F.array(*[F.lit(x) for x in model.labels])
    out = [F.col("_sid").alias(id_col),
           F.when(has, F.col("_best")).cast("int").alias("score"),
           F.when(has, F.element_at(labels, F.col("_best") + 1)).alias("label")]
    for i, name in enumerate(PCT_COLUMNS):
        out.append(F.when(has, F.floor(F.col(f"_p{i}") * 100.0 + 0.5)).cast("int").alias(name))
    return normed.select(*out)
