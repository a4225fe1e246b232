"""An exactly-once streaming sink for tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from payoutlake.session import session_settings
from payoutlake.sources.scratch import scratch_scope
from payoutlake.sources.table import StreamProgress, Table

# Without watermarks, state is never evicted, so keep it on disk. Existing session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TableStream:
    """A stream that passes each micro-batch to `write`, which must finish by writing `table` with the given progress.

    Spark may replay the last micro-batch after a restart. The table commits the progress together with the data, so
    replayed batches can be skipped. The checkpoint (offsets and state) is stored next to the table directory.
    """

    rows: DataFrame
    table: Table
    write: Callable[[DataFrame, StreamProgress], None]
    output_mode: str = "append"

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def keep_running(self, interval: str) -> StreamingQuery:
        """Start the query with a processing-time trigger `interval`, such as '1 minute'."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: object) -> StreamingQuery:
        spark = self.rows.sparkSession
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        with session_settings(
            spark,
            {
                name: spark.conf.get(name, value)
                for name, value in STATE_STORE_SETTINGS.items()
            },
        ):
            return writer.start(checkpointLocation=f"{self.table.state_path}/stream")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        progress = StreamProgress(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        if self.table.has_seen(progress):
            # The state store only advances when the batch is consumed, so write replays to the noop sink.
            batch_df.write.save(format="noop", mode="append")
            return
        # Spark disables adaptive query execution for stateful streams, but the writes rely on it.
        with scratch_scope(), session_settings(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.write(batch_df, progress)
