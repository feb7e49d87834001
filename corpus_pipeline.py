"""A training corpus from raw documents: five stages over the tables of a folder.

Toxic documents go, one document of each group of near copies stays, text that repeats
across documents is cut, documents that hold benchmark passages go, and the sources are
mixed to their target weights.  Every stage works on all that the one before it kept.

Defined results: null and empty texts pass every filter; without labels nothing is toxic,
and without benchmark items nothing is contaminated.  Columns beside the key and the text
are carried along, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.decontamination import contamination
from pitlane.llm.mixing import mix
from pitlane.llm.ngram_join import near_duplicates
from pitlane.llm.queries import is_contaminated, table, toxicity_model
from pitlane.llm.substring_dedup import remove_repeats
from pitlane.llm.toxicity import toxicity
from pitlane.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labels doesn't call toxic."""
    model = toxicity_model(docs, table(spark, sf_dir, "labels"))
    return docs.select(F.struct("*").alias("document"), toxicity(spark, model).alias("found")).where("found.score < 0.5").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Different texts that share an id stay or go together; of rows that repeat both, one stays.
    Rows without an id all stay.
    """
    named = docs.where("doc_id is not null")
    first = near_duplicates(named.select("doc_id", "text")).where("class_id = doc_id").select("doc_id")
    kept = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing left go.

    A cut through a character takes the whole character.
    """
    others = {name: f"other_{k}" for k, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    whole = docs.select("doc_id", "text", F.col("text").isNull().alias("missing"), *(F.col(name).alias(other) for name, other in others.items()))
    cut = remove_repeats(whole, carry=("missing", *others.values()), whole_characters=True).where("n_removed = 0 or length(kept) > 0")
    text = F.when(~F.col("missing"), F.col("kept").cast("string"))
    columns = {"doc_id": F.col("doc_id"), "text": text} | {name: F.col(other) for name, other in others.items()}
    if "n_chars" in others:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length(text)).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[name].alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    found = docs.select(F.struct("*").alias("document"), contamination(table(spark, sf_dir, "benchmark")).alias("found"))
    return found.where(~is_contaminated("found")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    ``copy`` counts them from 1 (with a leading underscore if documents have such a column).
    Rows that repeat both id and text count as one document's copies.
    """
    number = "copy"
    while number in docs.columns:
        number = f"_{number}"
    key = F.struct("doc_id", F.xxhash64("text").alias("of_text")).alias("key")
    taken = mix(docs.select(key, "text", "source"), key="key").where("copies > 0").groupBy("key").agg(F.sum("copies").cast("int").alias("copies"))
    one = docs.select(key, F.struct("*").alias("document")).dropDuplicates(["key"])
    return one.join(taken, "key").select("document.*", F.explode(F.sequence(F.lit(1), "copies")).alias(number))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's output is written and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
