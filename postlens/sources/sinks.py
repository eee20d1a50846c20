"""Writers: collections appended by id, quarantine tables, per-window partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import DOCUMENT_SCHEMA


def _on_file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, through the Hadoop file system of the path."""
    fs, hpath = _on_file_system(spark, path)
    return fs.exists(hpath)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    fs, hpath = _on_file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder, the mark of a finished step."""
    fs, hpath = _on_file_system(spark, path)
    fs.mkdirs(hpath)


def read_documents_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """Documents stored at ``path``, or an empty frame when nothing is there yet."""
    if path_exists(spark, path):
        return spark.read.schema(DOCUMENT_SCHEMA).parquet(path)
    return spark.createDataFrame([], DOCUMENT_SCHEMA)


def append_documents(docs: DataFrame, target: str) -> None:
    """Append documents to a collection folder (the caller guarantees new ids)."""
    docs.write.mode("append").parquet(target)


def write_quarantine(rejects: DataFrame, target: str) -> None:
    """Append rejected rows with their reason to a quarantine table."""
    rejects.write.mode("append").partitionBy("reason").parquet(target)


def overwrite_partitions(df: DataFrame, target: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay.

    Dynamic partition overwrite makes a rewrite of one window replace that
    window's folder, so re-running a micro-batch is idempotent.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(target))


def ids_of(docs: DataFrame, id_col: str = "_id") -> DataFrame:
    """The non-null ids of a collection, the key set of an anti-join."""
    return docs.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull())
