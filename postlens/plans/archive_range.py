"""Loading a range of the archive's minute files, with a report of every line's fate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators import dedup, normalize
from postlens.session import work_path
from postlens.sources.archive import read_archive_files
from postlens.sources.sinks import append_documents, ids_of, read_documents_or_empty


def line_fates(parsed: DataFrame, known: DataFrame) -> DataFrame:
    """What becomes of each file's lines when their posts are stored once.

    ``parsed`` are parsed archive lines, ``known`` the distinct ids already
    stored. A line yields no post (rejected), or a post that is stored
    already, the first of its id (loaded), or a later one (repeated). Lines
    are counted by file and id inside the tasks first, so an id repeated in a
    third of them moves one row per file.
    """
    post_id = F.when(F.col("is_post"), F.col("rec.id"))
    per_id = parsed.groupBy("file_path", post_id.alias("_id")).agg(F.count("*").alias("n"))
    first_file = F.row_number().over(Window.partitionBy("_id").orderBy("file_path")) == 1
    is_post, is_known = F.col("_id").isNotNull(), F.col("known").isNotNull()
    rows = (per_id.join(known.withColumn("known", F.lit(True)), "_id", "left")
            .withColumn("fresh", (is_post & ~is_known & first_file).cast("long")))
    return (rows.groupBy("file_path")
            .agg(F.sum("n").alias("lines"),
                 F.sum(F.when(is_post, 0).otherwise(F.col("n"))).alias("rejected"),
                 F.sum(F.when(is_known, F.col("n")).otherwise(0)).alias("already_stored"),
                 F.sum("fresh").alias("loaded"),
                 F.sum(F.when(is_post & ~is_known, F.col("n") - F.col("fresh")).otherwise(0)).alias("repeated")))


def load_archive_range(spark: SparkSession, root: str, stored: DataFrame, target: str,
                       hours: tuple[int, int] = (21, 24), minutes: tuple[int, int] = (10, 60)) -> DataFrame:
    """Load the minute files of ``[hours) x [minutes)`` under ``root`` and report per file.

    Posts whose ids neither ``stored`` nor the collection folder ``target``
    holds are appended to ``target``, the first line of an id winning.
    Returns file_path, lines, rejected, already_stored, loaded and repeated;
    the last four add up to lines. Files outside the range are not opened.

    The parsed lines are kept in the shared work folder, so each file is read
    and parsed once. A load that stops on the way can be run again.
    """
    staged = work_path(spark, "archive_range")
    normalize.parse_archive(read_archive_files(spark, root, hours, minutes)).drop("line").write.parquet(staged)
    parsed = spark.read.parquet(staged)
    known = ids_of(stored).union(ids_of(read_documents_or_empty(spark, target))).distinct()
    report = line_fates(parsed, known).checkpoint()  # before the load makes its own ids known
    posts = normalize.flat_archive_posts(parsed).withColumnRenamed("id", "_id")
    new = dedup.new_documents(posts, known).withColumnRenamed("_id", "id")
    firsts = dedup.first_per_key(new, "id", [F.col("file_path"), F.col("line_no")])
    append_documents(normalize.to_documents(firsts), target)
    return report
