"""Run streaming queries and deduplicate redelivered events."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.runtime import is_local, materialize
from halfstar.sources.published import OutputFolder
from halfstar.streaming.sinks import AppendSink

# Events can be redelivered at any time, so state never expires and must be stored on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # By default Spark rejects chained stateful operators, as the downstream one could drop rows behind the watermark.
    # Chaining is safe here: these streams have no watermark and only aggregate deltas, each of which is emitted once.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns. No watermark is used, because duplicates can arrive arbitrarily late.

    Unlike ``dropDuplicates``, an aggregation merges duplicates before the shuffle, so a producer stuck in a retry loop
    does not overload a single task. An event is emitted only while its min and max batch timestamps are equal, that
    is, in the first batch that contains it.
    """
    grouped = feed.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *feed.columns
    )
    return (
        grouped.agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def run_stream(
    stream: DataFrame,
    output: OutputFolder,
    name: str,
    sinks: Sequence[AppendSink],
    every: str | None = None,
) -> None:
    """Write each micro-batch's updated rows to the sinks in order.

    Stops once the available input is processed, or runs indefinitely if ``every`` sets a trigger interval.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the full batch once. This also commits its state when every sink has already written the batch.
        materialized_df = materialize(batch)
        for sink in sinks:
            sink.write(materialized_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_stream_defaults(stream.sparkSession):
        query = writer.start(checkpointLocation=f"{output.path}/_checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    # Create empty tables if the stream has had no input yet, so that downstream reads do not fail.
    for sink in sinks:
        if not sink.table.exists():
            sink.write(
                stream.sparkSession.createDataFrame([], stream.schema), batch_id=-1
            )


def run_combined_streams(
    flows: Sequence[tuple[DataFrame, AppendSink]],
    output: OutputFolder,
    name: str,
    every: str | None = None,
) -> None:
    """Run several (stream, sink) pairs as a single query, so that their tables are updated in the same micro-batch."""

    def transform_flow(index: int, sink: AppendSink, batch: DataFrame) -> DataFrame:
        return sink.transform(
            batch.filter(f"flow_{index} IS NOT NULL").select(f"flow_{index}.*")
        )

    tagged = (
        stream.select(F.struct("*").alias(f"flow_{index}"))
        for index, (stream, _) in enumerate(flows)
    )
    sinks = [
        replace(sink, transform=partial(transform_flow, index, sink))
        for index, (_, sink) in enumerate(flows)
    ]
    run_stream(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged),
        output,
        name,
        sinks,
        every,
    )


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_configs = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_configs.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_configs:
            spark.conf.unset(key)
