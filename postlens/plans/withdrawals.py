"""Withdrawing posts that their authors deleted from the stored collections.

The archived stream carries delete notices between its posts. A withdrawal
writes only those files of a collection anew that hold a named post, and then
makes a commit record, an empty folder. Readers leave out the files that a
committed withdrawal replaced, so one that stops on the way changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlens.operators.normalize import parse_object
from postlens.schemas import DOCUMENT_SCHEMA
from postlens.session import table_path, work_path
from postlens.sources.archive import read_archive_lines
from postlens.sources.sinks import list_folder, make_folder
from postlens.sources.tables import ARCHIVE, CURRENT

APPLY_DELETIONS_SQL = """
WITH parsed AS (
  SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END AS j FROM archive_lines
),
withdrawn AS (
  SELECT TRY_CAST(json_extract(j, '$.delete.status.id') AS BIGINT) AS id FROM parsed
  WHERE json_type(j, '$.delete.status.id') IN ('UBIGINT', 'BIGINT')
)
SELECT 'current' AS collection, c.* FROM posts_current c ANTI JOIN withdrawn w ON w.id = c._id
UNION ALL SELECT 'archive', a.* FROM posts_archive a ANTI JOIN withdrawn w ON w.id = a._id
"""

_STATUS = StructType([StructField("id", LongType())])
DELETE_NOTICE_JSON = StructType([StructField("delete", StructType([StructField("status", _STATUS)]))])


def withdrawn_ids(lines: DataFrame) -> DataFrame:
    """Distinct ids, as ``_id``, of the posts that delete notices among the archive lines name."""
    notices = parse_object(lines.select("line"), "line", DELETE_NOTICE_JSON, "notice")
    return notices.select(F.col("notice.delete.status.id").alias("_id")).where("_id is not null").distinct()


@dataclass
class Collection:
    """A stored collection, the Parquet files at ``first``, and the withdrawals made from it.

    Under ``folder`` are ``documents/<n>``, what the n-th withdrawal left of
    the files it replaced; ``replaced/<n>``, the names of those files; and
    ``commits/<n>``. The replaced files stay, so that jobs that still read
    them can finish; delete them when the posts must be gone from disk too.
    """

    spark: SparkSession
    first: str
    folder: str

    def _commits(self) -> list[int]:
        return sorted(int(name) for name in list_folder(self.spark, f"{self.folder}/commits"))

    def _files(self) -> DataFrame:
        """The documents, and the file that holds each; Spark opens no replaced file."""
        commits = self._commits()
        docs = self.spark.read.schema(DOCUMENT_SCHEMA).parquet(
            self.first, *(f"{self.folder}/documents/{n}" for n in commits))
        docs = docs.select("*", F.col("_metadata.file_path").alias("file"))
        if not commits:
            return docs
        # names of files only, of which Spark's driver keeps a list for every table it reads
        replaced = self.spark.read.text([f"{self.folder}/replaced/{n}" for n in commits]).collect()
        return docs.where(~F.col("file").isin([r.value for r in replaced]))

    def documents(self) -> DataFrame:
        return self._files().drop("file")

    def withdraw(self, ids: DataFrame) -> bool:
        """Take out the documents whose ``_id`` is among the ids; returns whether there were any."""
        docs = self._files()
        touched = docs.join(ids, "_id", "left_semi").select("file").distinct().checkpoint()
        names = [r.file for r in touched.collect()]
        if not names:
            return False
        n = max(self._commits(), default=0) + 1
        kept = docs.where(F.col("file").isin(names)).join(ids, "_id", "left_anti")
        kept.select(*DOCUMENT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{self.folder}/documents/{n}")
        touched.write.mode("overwrite").text(f"{self.folder}/replaced/{n}")
        make_folder(self.spark, f"{self.folder}/commits/{n}")
        return True


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both collections without the posts that a delete notice in the archived stream names."""
    ids = withdrawn_ids(read_archive_lines(spark, data_dir)).checkpoint()
    folder = work_path(spark, "withdrawals")
    left = []
    for name, table in [("current", CURRENT), ("archive", ARCHIVE)]:
        collection = Collection(spark, table_path(data_dir, table), f"{folder}/{name}")
        collection.withdraw(ids)
        left.append(collection.documents().select(F.lit(name).alias("collection"), *DOCUMENT_SCHEMA.fieldNames()))
    return left[0].unionByName(left[1])
