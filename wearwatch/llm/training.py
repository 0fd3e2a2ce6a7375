"""Bounded, repeatable samples of labelled texts for models that one task trains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most `max_rows` labelled texts: columns key, text, label.

    The rows with the smallest hash of their id are taken, so reruns train on the same rows.
    Rows without a label are left out; an id labelled twice counts with its larger label. Only
    the ids of the sample are broadcast, at most `max_rows` of them.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("__label"))
              .withColumn("__key", F.xxhash64("doc_id")).orderBy("__key", "doc_id").limit(max_rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("__key").alias("key"), "text", F.col("__label").alias("label")))
