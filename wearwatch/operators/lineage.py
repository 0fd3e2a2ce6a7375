"""Cutting lineage of intermediates that several later stages read."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_dir_set(df: DataFrame) -> bool:
    return df.sparkSession.sparkContext._jsc.sc().getCheckpointDir().isDefined()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and continue from the written copy, so
    that later stages reading it several times do not recompute its upstream, and a lost
    executor does not send the job back to the raw input. Without a configured checkpoint
    folder the DataFrame is returned unchanged (recomputed where needed, still correct).

    The copy is Parquet: it is written in one pass without holding the rows in memory, later
    stages read only the columns they use, and Spark knows its size when it plans a join. Rows
    may come back in other partitions than they were written from."""
    if not checkpoint_dir_set(df):
        return df
    path = f"{df.sparkSession.sparkContext._jsc.sc().getCheckpointDir().get()}/wearwatch-cut-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage_in_place(df: DataFrame) -> DataFrame:
    """Like ``cut_lineage``, for rows that have to stay in their partitions.

    The rows are persisted while the checkpoint is written: an eager checkpoint runs one job to
    count the rows and another to write them, and without the persisted copy the second job
    would compute the plan again. The persisted copy is released once the files are written."""
    if not checkpoint_dir_set(df):
        return df
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
