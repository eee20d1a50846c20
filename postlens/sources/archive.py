"""Archived stream files: one JSON object per line in ``yyyy/MM/dd/HH/mm.json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import ARCHIVE_LINE_SCHEMA
from postlens.session import table_path
from postlens.sources.tables import ARCHIVE_LINES

# The hour and minute parts of an archive file path ``yyyy/MM/dd/HH/mm.json``.
PATH_HOUR = r"(^|/)\d{4}/\d{2}/\d{2}/(\d{2})/(\d{2})\.json$"


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive as a table of ``(file_path, line_no, line)``."""
    return spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(table_path(data_dir, ARCHIVE_LINES))


def _two_digits(bounds: tuple[int, int]) -> str:
    return "{" + ",".join(f"{i:02d}" for i in range(*bounds)) + "}"


def read_archive_files(spark: SparkSession, root: str, hours: tuple[int, int] = (0, 24),
                       minutes: tuple[int, int] = (0, 60)) -> DataFrame:
    """Read the minute files of ``[hours) x [minutes)`` under ``root`` into ``(file_path, line_no, line)``.

    The range is part of the path pattern, so other files are never opened.
    Spark reports an error if no file matches.

    ``file_path`` is the path relative to ``root``. Minute files are far
    smaller than a file split, so each file is read by one task and the
    generated id orders its lines; ``line_no`` therefore increases along a
    file, with gaps.
    """
    raw = (spark.read.text(f"{root}/*/*/*/{_two_digits(hours)}/{_two_digits(minutes)}.json")
           .select(F.col("_metadata.file_path").alias("abs_path"), F.col("value").alias("line"),
                   F.monotonically_increasing_id().alias("line_no")))
    rel = F.regexp_extract("abs_path", r"(\d{4}/\d{2}/\d{2}/\d{2}/\d{2}\.json)$", 1)
    return raw.select(rel.alias("file_path"), "line_no", "line")


def path_hour(file_path) -> F.Column:
    """The ``HH`` part of an archive file path, as an integer."""
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.regexp_extract(c, PATH_HOUR, 2).try_cast("int")


def path_minute(file_path) -> F.Column:
    """The ``mm`` part of an archive file path, as an integer."""
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.regexp_extract(c, PATH_HOUR, 3).try_cast("int")
