"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder with the input tables) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents. All but the last return the columns of
`documents`.

| stage | effect |
|---|---|
| toxicity | drops documents scored as toxic |
| near_duplicates | keeps one document of each group linked by similar texts |
| secrets | replaces secrets in the text by a mark |
| mixing | repeats or drops documents so that sources meet their target weights |
| packing | places the documents' tokens in sequences of at most 4096 |

Nulls: a null text counts as empty, and rows without an id are never near duplicates. Repeated rows
with one id and text count as copies of one document until mixing repeats documents on purpose.
Different texts under one id are separate documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.jaccard_join import JoinConfig, near_duplicates
from wearwatch.llm.mixing import mix_sources, word_count
from wearwatch.llm.packing import pack, pieces
from wearwatch.llm.secrets import SecretTagger, redact
from wearwatch.llm.tables import stored
from wearwatch.llm.toxicity import ToxicityModel

TOXIC = 0.7
SEQUENCE_TOKENS = 4096


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the `labels` table does not score as toxic."""
    model = ToxicityModel.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Documents are compared under a key made from id and text, so that texts which share an id by
    mistake don't stand for one another.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    keyed = docs.withColumn("_key", key)
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), JoinConfig(words=5, percent=80))
    groups = groups.select(F.col("doc_id").alias("_key"), "component_id").distinct()
    first = (keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key"))
    return (keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
            .unionByName(docs.where("doc_id IS NULL")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced and n_chars set to the new length."""
    tagger = SecretTagger.fit(docs)
    clean = docs.withColumn("text", redact(F.col("text"), tagger.spans(F.col("text"))))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it."""
    mixed = mix_sources(docs, word_count(F.col("text")), into="mix")
    return mixed.withColumn("mix", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return pack(stored(pieces(docs, SEQUENCE_TOKENS)), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
