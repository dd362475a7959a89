"""Helpers for streaming Parquet files and running checkpointed streaming queries."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parapet.session import is_local, temporary_defaults
from parapet.sources.keyed_table import KeyedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or folder as a stream with an explicit schema."""
    # Spark's file source accepts only folders and globs. A glob matching exactly this path works for single files too.
    pattern = re.sub(r"(\w)/*$", r"[\1]", path)
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(pattern)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under ``folder``.

    Triggers at ``interval``, such as '1 minute', or processes all available data and stops if none is given. State
    grows with the number of IDs, so it is stored off-heap in RocksDB unless the session configures another provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/progress").trigger(
        **trigger
    )
    defaults = {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER}
    if is_local(spark):
        # Each shuffle partition opens its own state store, and AQE does not coalesce them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with temporary_defaults(spark, defaults):
        return (
            writer.start()
        )  # The query keeps its own copy of the session configuration.


def build_upsert_writer(stream_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated groups into ``table``, skipping replayed batches."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches:
            # The rows are already written, but the batch must be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
