"""One job per corpus operation, from the tables in a folder to a table of per-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.benchmark_leaks import benchmark_passages
from pitwall.llm.chat_views import chat_views
from pitwall.llm.exact_duplicates import exact_duplicates
from pitwall.llm.main_text import main_text
from pitwall.llm.near_duplicates import near_duplicates
from pitwall.llm.packing import pack_documents
from pitwall.llm.repeated_text import without_repeated_text
from pitwall.llm.similar_lines import without_similar_lines
from pitwall.llm.token_counts import token_counts
from pitwall.llm.token_files import read_token_files, write_token_files
from pitwall.llm.toxicity import held_out, toxicity_score, train
from pitwall.llm.whitening import fit_whitening, identity_error, usable, whitened


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the binary token files, as read back from them."""
    files = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = benchmark_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    groups = exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return groups.select(
        "doc.doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest doc_id of its group of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "slot")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands elsewhere, and a digest of the rest."""
    found = without_repeated_text(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def dialogue_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue as a training text from the view of each of its speakers."""
    return chat_views(spark.read.parquet(f"{folder}/conversations.parquet"))


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that nearly equal an earlier one."""
    return without_similar_lines(spark.read.parquet(f"{folder}/documents.parquet"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether it exceeds a context of 4,096."""
    counts = token_counts(spark.read.parquet(f"{folder}/documents.parquet"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 8 main directions of all embeddings, scaled to variance 1.

    Entries are rounded to whole 1,024ths first, so that sums over any number of rows are exact.
    ``deviation`` is null beyond 64 bits.
    """
    given = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rounded = F.transform("vector", lambda entry: F.floor(1024 * entry) + 100000)
    exact = given.where(usable(F.col("vector"))).select("vec_id", rounded.alias("exact"), rounded.cast("array<double>").alias("vector"))
    model = fit_whitening(exact, components=8)
    error = identity_error(exact, model)

    sums = F.lit([int(total) for total in model.sums]).cast("array<bigint>")
    apart = F.zip_with("row.exact", sums, lambda entry, total: entry * F.lit(model.n) - total)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, part: F.try_add(total, F.try_multiply(part, part)))
    explained = F.lit([float(variance / model.total) for variance in model.variances]).cast("array<double>")
    rows = whitened(exact, model).select("row.vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
