"""An append-only update log as the sink of an updating streaming aggregate.

Each micro-batch appends its updated rows tagged with the batch id.  If a
batch is replayed after a failure it produces the same rows for the same id,
so reading "the row of the highest batch id per key" gives the same table
however often batches were retried: exactly-once results without deleting
or overwriting anything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ID = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def update_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("append").option(
            "compression", "zstd"
        ).parquet(path)

    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row per key of an update log (empty, with ``schema``, before any batch)."""
    empty = spark.createDataFrame([], schema)
    try:
        log = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    values = [c for c in empty.columns if c not in keys]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("__row")
    )
    return newest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values]).select(
        *empty.columns
    )


def run_available(updates: DataFrame, state_dir: str) -> None:
    """Append the updates of everything that has arrived to the log in ``state_dir``, then stop.

    The state is kept in RocksDB, on the executors' disks, so that it may outgrow their memory.
    """
    conf = updates.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            updates.writeStream.outputMode("update")
            .foreachBatch(update_log_writer(f"{state_dir}/updates"))
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
