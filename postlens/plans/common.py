"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.normalize import from_documents
from postlens.operators.sentiment import SentimentModel, load_model
from postlens.sources.tables import ARCHIVE, CLASSES, CURRENT, LEXICON, read_posts, read_table


def stored_posts(spark: SparkSession, data_dir: str, columns: list[str],
                 collection: str = CURRENT) -> DataFrame:
    """Flat posts of a stored collection, only the named post columns."""
    return from_documents(read_posts(spark, data_dir, collection), list(dict.fromkeys(columns)))


def both_periods(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current and archived posts in one frame with a ``period`` column.

    The union is positional on identical schemas, so the two scans stay
    separate and each keeps its own column pruning.
    """
    columns = list(dict.fromkeys(columns))
    current = stored_posts(spark, data_dir, columns, CURRENT).withColumn("period", F.lit("current"))
    archive = stored_posts(spark, data_dir, columns, ARCHIVE).withColumn("period", F.lit("archive"))
    return current.unionByName(archive)


def sentiment_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """The stored lexicon and class tables as a scoring model."""
    return load_model(read_table(spark, data_dir, LEXICON), read_table(spark, data_dir, CLASSES))
