"""From raw documents to packed training sequences, one written table after each stage.

Toxic documents, copies, near copies and documents with benchmark passages leave; the rest is
packed. Each stage reads what the stage before it wrote, so a lost executor costs no more than
parts of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.benchmark_leaks import without_benchmark_passages
from pitwall.llm.exact_duplicates import exact_duplicates
from pitwall.llm.near_duplicates import near_duplicates
from pitwall.llm.packing import pack_documents
from pitwall.llm.storage import stored
from pitwall.llm.toxicity import toxicity_score, train


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the model, trained on the labelled ones among them, finds toxic."""
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity_score(model, F.col("text")) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates(docs).where("kept").select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which a passage of a benchmark item stands."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the training sequences, with their ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in a folder that also holds labels and benchmark."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
