"""Streaming file sources for landing folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from taktline.sources.folder import Folder
from taktline.sources.schemas import SCHEMAS

FILES_PER_BATCH = 10_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips files over a week older than the newest."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land under ``inbox``, using the ``task_log`` or ``task_feed`` schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(Folder(spark, inbox).make().path)
    )
