"""Shared monitor implementation: a streaming query that keeps a result table up to date."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taktline.session import is_local, session_settings, get_target_partitions
from taktline.sources.folder import Folder
from taktline.sources.revised_table import VersionedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the shuffle partition and state store settings for a streaming query.

    On a cluster the state outgrows the JVM heap, so RocksDB is used unless the session already sets a provider.
    """
    settings = {"spark.sql.shuffle.partitions": str(get_target_partitions(spark))}
    if not is_local(spark):
        settings[_STATE_STORE_SETTING] = (
            spark.conf.get(_STATE_STORE_SETTING, None) or _ROCKSDB
        )
    return settings


@dataclass(frozen=True)
class Monitor:
    """A stream, checkpointed under ``folder``, whose ``step`` writes each micro-batch as a revision of ``table``."""

    stream: DataFrame
    step: Callable[[DataFrame, int], None]
    table: VersionedTable
    folder: Folder
    output_mode: str = "update"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query from its checkpoint. Accepts a trigger such as ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.step
        )
        writer = writer.option("checkpointLocation", (self.folder / "progress").path)
        spark = self.stream.sparkSession
        with session_settings(spark, _get_state_store_settings(spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def result(self) -> DataFrame:
        """Return the result table as of the last completed micro-batch."""
        return self.table.read()
