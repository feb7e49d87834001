"""Each operator applied to the whole tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import toxicity as tagging
from pitlane.llm.decontamination import contamination
from pitlane.llm.importance import resample
from pitlane.llm.language_model import score_documents
from pitlane.llm.licenses import scan_licenses
from pitlane.llm.mixing import mix
from pitlane.llm.ngram_join import near_duplicates
from pitlane.llm.sharding import interleave
from pitlane.llm.substring_dedup import remove_repeats
from pitlane.llm.token_counts import token_count
from pitlane.llm.topk import quantised, top_k


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable fold number from the decimal text of an id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-tokens and vocabulary tokens of every document."""
    return table(spark, folder, "documents").select("doc_id", token_count(spark).alias("t")).select("doc_id", "t.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What of the benchmark each document holds; contaminated if a twentieth of its words are hit."""
    scanned = table(spark, folder, "documents").select("doc_id", contamination(table(spark, folder, "benchmark")).alias("c"))
    return scanned.select(
        "doc_id", "c.n_words", "c.n_hit", F.size("c.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("c.items")).cast("binary"), 256).alias("items_sha256"), is_contaminated("c").alias("contaminated"))


def is_contaminated(column: str) -> Column:
    return (F.col(f"{column}.n_hit") > 0) & (20 * F.col(f"{column}.n_hit") >= F.col(f"{column}.n_words"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; the labels of one fold in five are held out."""
    documents = table(spark, folder, "documents")
    model = toxicity_model(documents, table(spark, folder, "labels"))
    score = F.col("t.score")
    return documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), tagging.toxicity(spark, model).alias("t")).select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.size("t.spans").alias("n_spans"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> tagging.Tagger:
    """Fitted on the labelled documents outside the held-out fold."""
    return tagging.train(documents, labels.where(fold("doc_id", 5) != 0))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by the weights 1, 2, 3 takes of each document."""
    return mix(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, by the inner product of whole-number components."""
    vectors = table(spark, folder, "embeddings").select("vec_id", quantised("embedding").alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 50 bytes that an earlier one holds."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; one fold in seven is held out from learning."""
    scored = score_documents(table(spark, folder, "documents"), fold("doc_id", 7) != 2)
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; shards differ by one row at most and hold all sources in proportion."""
    text = F.col("text").cast("binary")
    sized = table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"))
    return interleave(sized).select(
        "document.doc_id", "document.size", "document.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document, and the rank of the quarter drawn to resemble the benchmark."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
