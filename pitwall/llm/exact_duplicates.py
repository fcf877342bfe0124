"""Find documents with equal texts as they arrive, by a stream that remembers every text seen.

The stream's state is kept on the executors' disks, backed up to the shared folder, and never
expires. For each digest of a text it holds the number of documents, the largest doc_id and so
the place where the text can be found again. Documents that hit a known digest are compared with
that text byte by byte.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.llm.storage import new_folder, stored

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # else each partition of the state reserves many megabytes of disk, however little it holds
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@F.arrow_udf(StringType())
def lower_ascii(text):
    """Lower-case A-Z and leave all other characters as they are."""
    return pc.ascii_lower(text)


def normalised(text: Column) -> Column:
    return lower_ascii(F.coalesce(text.cast("string"), F.lit("")))


def digest(text: Column) -> Column:
    """SHA-256 of a normalised text."""
    return F.unhex(F.sha2(text, 256))


def remember(docs: DataFrame, folder: str) -> DataFrame:
    """Stream the documents into the state kept in ``folder`` and return the state:
    ``digest``, ``keep_id`` (the largest doc_id) and ``group_size``.

    Later calls with the same folder add further documents. A call that was stopped can be
    repeated once its documents are all in ``arrived``: the stream goes on where it was.
    """
    spark = docs.sparkSession
    keys = docs.select(F.col("doc_id").cast("long"), digest(normalised(F.col("text"))).alias("digest"))
    keys.write.mode("append").parquet(f"{folder}/arrived")
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        arrived = spark.readStream.schema(keys.schema).parquet(f"{folder}/arrived")
        seen = arrived.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        stream = seen.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
        stream.option("checkpointLocation", f"{folder}/state").start().awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    state = spark.read.format("statestore").load(f"{folder}/state")
    held = state.schema["value"].dataType.names
    return state.select("key.digest", F.col(f"value.{held[0]}").alias("keep_id"), F.col(f"value.{held[1]}").alias("group_size"))


def exact_duplicates(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Every row of ``docs`` with the document that stands for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Returns ``doc``
    (the whole row, so that its columns cannot clash), ``digest``, ``keep_id`` (the largest doc_id
    among equal texts), ``group_size`` and ``kept``. Exactly one row of each text is kept: if several
    have the largest doc_id, or none has any, one of them is. A null doc_id is below all others. An
    empty table gives no rows.
    """
    folder = folder or new_folder(docs.sparkSession, "seen-texts")
    groups = remember(docs, folder)
    rows = docs.select(F.struct("*").alias("doc"), normalised(F.col("text")).alias("bytes"))
    rows = rows.withColumn("digest", digest(F.col("bytes"))).join(groups, "digest")
    stays = F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))
    kept = rows.where(stays & (F.col("group_size") > 1)).groupBy("digest").agg(F.max("bytes").alias("kept_bytes"))
    same = F.col("kept_bytes").isNull() | (F.col("kept_bytes") == F.col("bytes"))
    checked = F.when(same, stays).otherwise(F.raise_error(F.lit("different texts have one digest")).cast("boolean"))
    found = rows.join(kept, "digest", "left").select("doc", "digest", "keep_id", "group_size", checked.alias("kept"))

    arrived = docs.sparkSession.read.parquet(f"{folder}/arrived").groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    repeated = arrived.where("rows > 1").join(groups, "digest").where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select("digest")
    if repeated.isEmpty():
        return found
    # of the rows that could all stay, the first as written does
    repeated = stored(repeated, "repeated-rows")
    numbered = stored(
        found.where("kept").join(repeated, "digest", "left_semi").withColumn("row", F.monotonically_increasing_id()), "rows-that-could-stay"
    )
    first = numbered.groupBy("digest").agg(F.min("row").alias("row")).withColumn("first", F.lit(True))
    decided = numbered.join(first, ["digest", "row"], "left").withColumn("kept", F.col("first").isNotNull())
    others = found.where("not kept").unionByName(found.where("kept").join(repeated, "digest", "left_anti").select(found.columns))
    return others.unionByName(decided.select(found.columns))
