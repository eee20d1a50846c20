"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlens.session import work_path


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder and read it back.

    Like a checkpoint this cuts the lineage. Spark also learns the table's
    size, and so broadcasts it in joins only if it is below the session's
    threshold.
    """
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
