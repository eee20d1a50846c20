"""Readers of the stored tables.

Each table is one Parquet dataset named after it inside a data folder. The
readers pass explicit column selections down so Catalyst prunes the scan,
nested author fields included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import DOCUMENT_SCHEMA
from postlens.session import table_path

CURRENT = "posts_current"
ARCHIVE = "posts_archive"
MESSAGES = "post_messages"
ARCHIVE_LINES = "archive_lines"
LEXICON = "sentiment_lexicon"
CLASSES = "sentiment_classes"
LABELS = "post_labels"
TIMES = "post_times"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_posts(spark: SparkSession, data_dir: str, collection: str = CURRENT,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan a stored post collection in full.

    ``fmt`` and ``options`` let the same call read the collection from a
    document-store connector (``format("mongodb")`` with its options) where
    one is installed; by default the collection is a Parquet table. A
    connector read is given the document schema, so no sampling pass runs
    to infer one and every job sees the same columns.
    """
    if fmt == "parquet":
        return read_table(spark, data_dir, collection)
    reader = spark.read.schema(DOCUMENT_SCHEMA).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
