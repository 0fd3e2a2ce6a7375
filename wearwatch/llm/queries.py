"""The corpus operators as jobs: each takes (spark, folder with the input tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.jaccard_join import JoinConfig, near_duplicates
from wearwatch.llm.mixing import mix_sources, word_count
from wearwatch.llm.neighbours import build_index, search, usable
from wearwatch.llm.packing import pack, pieces
from wearwatch.llm.periodic import find_runs
from wearwatch.llm.quality_classifier import QualityClassifier, score_quality
from wearwatch.llm.quality_rules import judge_quality
from wearwatch.llm.repeats import remove_repeats
from wearwatch.llm.secrets import SecretTagger, find_secrets
from wearwatch.llm.tables import new_path, stored
from wearwatch.llm.token_files import read_token_files, write_token_files
from wearwatch.llm.top_scores import top_scores, whole_vectors
from wearwatch.llm.toxicity import ToxicityModel, score_toxicity


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _remainder(n: int):
    """Fixed split of documents: checksum of the id's digits, modulo n."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out third."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = ToxicityModel.fit(docs, labels.where(_remainder(3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return judge_quality(read(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = read(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized, F.col("size")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to packed files and list what the files hold."""
    path = new_path(spark)
    write_token_files(read(spark, data_dir, "documents"), path)
    return read_token_files(spark.read.parquet(path), with_ids=False)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of at most 4096 tokens."""
    return pack(stored(pieces(read(spark, data_dir, "documents"), 4096)), 4096)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fifth."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = QualityClassifier.fit(docs, labels.where(_remainder(5) != 0))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = read(spark, data_dir, "documents")
    found = find_secrets(docs, SecretTagger.fit(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 85% or more on four-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), JoinConfig(words=4, percent=85))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by a search over all vectors."""
    rows = usable(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = search(build_index(rows), rows.where("id % 100 = 0"), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with any other."""
    rows = stored(whole_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding"))
    return top_scores(rows, rows.where("id % 100 = 0"), 10).withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most, and checksums of all its runs
    and of its text without repetitions."""
    found = find_runs(docs)
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length")))
    best = F.array_max(ranked)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-best["start"]).alias("start"),
        best["length"].alias("length"), (-best["period"]).alias("period"),
        F.floor(1000 * best["length"] / -best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
