"""Start the warehouse's streaming queries and await their termination."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stratamart.sources.batch_table import BatchTable

BatchHandler = Callable[[BatchTable, DataFrame, int], None]

_AGGREGATE_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a ``read`` function for its target table.

    The query's checkpoint is stored with the table, so restarting the job on the same warehouse resumes it.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait until the query has processed all data available when it started, then read the table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def write_micro_batches(
    stream_df: DataFrame, table: BatchTable, handler: BatchHandler, interval: str | None
) -> StreamJob:
    """Pass each micro-batch to ``handler``, which writes it to the declared table under its batch number.

    Spark may replay the last micro-batch after a restart; the table skips batch numbers already in its commit log.
    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped; otherwise it stops once all
    available data has been processed.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_no: handler(table, batch_df, batch_no)
    )
    return _start_query(writer, table, interval)


def write_aggregates(
    agg_df: DataFrame, table: BatchTable, interval: str | None
) -> StreamJob:
    """Overwrite a table with a small streaming aggregate after every micro-batch.

    A replayed micro-batch is written again, because Spark only saves state by computing it. The write is idempotent.
    """
    table.declare(like=agg_df)
    # The number of state stores is fixed when a query first starts, and each store writes a file per micro-batch.
    agg_df = _with_isolated_session(
        agg_df, {"spark.sql.shuffle.partitions": str(_AGGREGATE_STATE_PARTITIONS)}
    )
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return _start_query(writer, table, interval)


def _start_query(
    writer: DataStreamWriter, table: BatchTable, interval: str | None
) -> StreamJob:
    writer = writer.option("checkpointLocation", f"{table.path}/_progress")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return StreamJob(writer.start(), table.read)


def _with_isolated_session(
    stream_df: DataFrame, conf_overrides: Mapping[str, str]
) -> DataFrame:
    """Rebind the stream to a new session with ``conf_overrides`` applied, so that other queries are unaffected."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf_overrides}.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
