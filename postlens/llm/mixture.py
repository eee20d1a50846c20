"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words. The ratio of target to size is the
expected number of copies of its documents. The whole part of it is certain:
every document gets that many copies. The rest is sampled, short documents
with smaller odds than long ones: a document's rank
is its random odds u / (1 - u) divided by its inclusion odds p / (1 - p), and
the lowest ranks are taken until the source's words are reached.

The cut is found without sorting a source: word sums over fine bins of the
rank locate the bin that holds it, and only that bin's documents are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.stored import stored
from postlens.session import ensure_checkpoint_dir, table_path

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
SEED = 17
BINS = 1 << 16
#: A document of about this many words has half the chance of a very long one.
SHORT_WORDS = 50


def word_count(text: str) -> Column:
    """Number of runs of characters other than space and 0x09 to 0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Target words of each source from (source, source_size).

    Sources in code-point order, null last, take the weights in turn. They
    divide share times all words by weight, but none gets more than most
    times its own size; the excess goes to the others by weight. One row per
    source is all that this handles.
    """
    every = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(
        every.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # sources fill up in the order of cap / weight; what is left then divides among the others
    order = every.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap")
    still = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * F.lit(float(share)) - full) / still
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _of_source(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Add what is known of each row's source; a null source is one like others."""
    return rows.alias("r").join(known.alias("k"), F.col("r.source").eqNullSafe(F.col("k.source")), "left").drop(
        F.col("k.source"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES, chance: Column | None = None, seed: int = SEED) -> DataFrame:
    """Number of copies of every document in the mix.

    Takes doc_id, source and text. Returns row (all columns as given), size,
    source_size, target and copies, from 0 to most. chance, a positive column
    of docs, makes documents more or less likely than others of their source;
    without it a document's chance grows with its size (see SHORT_WORDS), as
    scraps of text are worth less than whole ones. A source's words miss its
    target by half a document at most, or half a set of equal rows.

    Null texts have no words, and documents without words follow the same
    draw. A null source is a source of its own. The draw hashes doc_id,
    source and size, so reruns agree and equal rows are taken together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    given = chance if chance is not None else F.lit(None)
    drawn = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size"),
                        given.cast("double").alias("chance"))
    drawn = drawn.withColumn("chance", F.coalesce("chance", (F.col("size") + 1) / (F.col("size") + SHORT_WORDS)))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), 11) + 0.5) / float(1 << 53)
    drawn = drawn.withColumn("u", uniform)
    small = drawn.select("source", "size", "chance", "u").checkpoint()
    totals = small.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.sum(F.col("size") * F.col("chance")).alias("chances"))
    plan = source_targets(totals.select("source", "source_size"), weights, share, most).alias("t").join(
        totals.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "s.chances")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(plan.withColumn("whole", F.floor(ratio)).withColumn("part", ratio - F.col("whole"))
            .withColumn("open", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("mean", F.when(F.col("chances") > 0, F.col("chances") / F.col("source_size")).otherwise(1.0)),
        "source-targets")

    def ranked(rows: DataFrame) -> DataFrame:
        chosen = F.least(F.lit(1.0), F.col("part") * F.col("chance") / F.col("mean"))
        # odds(u) / (odds(u) + odds(p)): the Pareto rank, mapped from 0 to 1
        won = F.col("u") * (1 - chosen)
        rank = F.when(won + (1 - F.col("u")) * chosen > 0, won / (won + (1 - F.col("u")) * chosen)).otherwise(1.0)
        return (_of_source(rows, plan).withColumn("rank", rank)
                .withColumn("bin", F.floor(F.col("rank") * (BINS - 1))))

    by_source = Window.partitionBy("source")
    bins = ranked(small).where("part > 0").groupBy("source", "open", "bin").agg(F.sum("size").alias("words"))
    through = F.sum("words").over(by_source.orderBy("bin"))
    cuts = stored(
        bins.withColumn("through", through).where("through >= open").groupBy("source")
        .agg(F.min(F.struct("bin", (F.col("through") - F.col("words")).alias("below"))).alias("cut"))
        .select("source", F.col("cut.bin").alias("cut"), F.col("cut.below").alias("below")), "source-cuts")
    # in the bin of the cut, a document is taken if its middle word still fits
    edge = _of_source(ranked(small), cuts).where("bin = cut").groupBy("source", "open", "below", "rank", "u").agg(
        F.sum("size").alias("words"))
    middle = F.col("below") + F.sum("words").over(by_source.orderBy("rank", "u")) - F.col("words") / 2
    last = stored(edge.withColumn("middle", middle).where("middle <= open").groupBy("source")
                  .agg(F.max(F.struct("rank", "u")).alias("last")), "source-last-taken")
    taken = (F.col("part") > 0) & (F.col("cut").isNull() | (F.col("bin") < F.col("cut")) | F.coalesce(
        (F.col("bin") == F.col("cut")) & (F.struct("rank", "u") <= F.col("last")), F.lit(False)))
    return _of_source(_of_source(ranked(drawn), cuts), last).select(
        "row", "size", "source_size", "target", (F.col("whole") + taken.cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents of the mix with their number of copies, in column copies."""
    kept = [c for c in docs.columns if c != "copies"]
    return mix_sources(docs).where("copies > 0").select(*(F.col("row")[c].alias(c) for c in kept), "copies")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the corpus, with its source's target."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    return mix_sources(docs).select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
