"""Moving old posts from the current collection to the archive.

Both collections change in one step. A move first writes what it changes to
new folders, where no reader looks, and then makes a commit record, an empty
folder, which Spark's file system does at once or not at all. Readers take
what the newest record stands for. A move that stops on the way leaves both
collections as they were; the next one writes over what it left behind.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import DOCUMENT_SCHEMA
from postlens.session import work_path
from postlens.sources.sinks import ids_of, list_folder, make_folder
from postlens.sources.tables import ARCHIVE, CURRENT, TIMES, read_posts, read_table

ARCHIVE_OLD_POSTS_SQL = """
WITH old AS (
  SELECT c.* FROM posts_current c JOIN post_times t ON t.post_id = c._id
  WHERE t.created_at < (SELECT date_trunc('day', max(created_at)) FROM post_times)
)
SELECT 'current' AS collection, * FROM posts_current WHERE _id NOT IN (SELECT _id FROM old)
UNION ALL SELECT 'archive', * FROM posts_archive
UNION ALL SELECT 'archive', * FROM old WHERE _id NOT IN (SELECT _id FROM posts_archive)
"""


@dataclass
class PostCollections:
    """The current and the archived collection, with the moves made between them.

    Under ``folder`` are ``current/<move>``, the whole current collection
    after a move; ``archive/<move>``, the documents that the move added; and
    ``commits/<move>``. Moves are numbered from 1. The archive, which grows
    for ever, is never written anew. Folders of earlier moves stay, so that
    jobs that still read them can finish.
    """

    folder: str
    first_current: DataFrame
    first_archive: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.first_current.sparkSession

    def last_move(self) -> int:
        return max((int(name) for name in list_folder(self.spark, f"{self.folder}/commits")), default=0)

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(DOCUMENT_SCHEMA).parquet(*paths)

    def current(self) -> DataFrame:
        last = self.last_move()
        return self._read(f"{self.folder}/current/{last}") if last else self.first_current

    def archive(self) -> DataFrame:
        added = [f"{self.folder}/archive/{move}" for move in range(1, self.last_move() + 1)]
        return self.first_archive.unionByName(self._read(*added)) if added else self.first_archive

    def move_old(self, times: DataFrame, cutoff: datetime) -> bool:
        """Move documents created before the cutoff; returns whether there were any.

        ``times`` has post_id and created_at; documents without a time stay.
        If the archive holds an id already, its document stays and the
        current one goes. A repeated id moves with all its rows.
        """
        current, move = self.current(), self.last_move() + 1
        old_ids = times.where(F.col("created_at") < F.lit(cutoff)).select(F.col("post_id").alias("_id")).distinct()
        old = current.join(old_ids, "_id", "left_semi")
        if old.isEmpty():
            return False
        new = old.join(ids_of(self.archive()), "_id", "left_anti").select(*DOCUMENT_SCHEMA.fieldNames())
        kept = current.join(old_ids, "_id", "left_anti").select(*DOCUMENT_SCHEMA.fieldNames())
        new.write.mode("overwrite").parquet(f"{self.folder}/archive/{move}")
        kept.write.mode("overwrite").parquet(f"{self.folder}/current/{move}")
        make_folder(self.spark, f"{self.folder}/commits/{move}")
        return True


def start_of_last_day(times: DataFrame) -> datetime | None:
    """00:00 UTC on the day of the latest created_at, or None without any."""
    seconds = times.agg(F.max(F.unix_seconds(F.col("created_at").cast("timestamp")))).first()[0]
    return None if seconds is None else datetime.fromtimestamp(seconds - seconds % 86400, timezone.utc)


def archive_old_posts(spark: SparkSession, data_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """Both collections after posts created before the cutoff have moved to the archive.

    By default the cutoff is the start of the last day that has a post.
    """
    times = read_table(spark, data_dir, TIMES)
    collections = PostCollections(work_path(spark, "post_collections"), read_posts(spark, data_dir, CURRENT),
                                  read_posts(spark, data_dir, ARCHIVE))
    cutoff = cutoff or start_of_last_day(times)
    if cutoff is not None:
        collections.move_old(times, cutoff)
    return (collections.current().withColumn("collection", F.lit("current"))
            .unionByName(collections.archive().withColumn("collection", F.lit("archive")))
            .select("collection", *DOCUMENT_SCHEMA.fieldNames()))
