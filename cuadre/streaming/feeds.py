"""Read a file feed as a stream and publish each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuadre.sources.schemas import TABLES
from cuadre.sources.scratch import scratch_scope
from cuadre.sources.warehouse import Release, Warehouse


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files arriving in ``<folder>/<table>/``, read oldest first.

    The stream polls for new files every ``interval``, such as "5 minutes". Without an interval, it
    processes the available files and stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table as a stream with its declared schema, without deduplicating it."""
        reader = spark.readStream.schema(TABLES[table].schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{table}")


def start_stream(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Release], object],
    feed: Feed,
    warehouse: Warehouse,
) -> StreamingQuery:
    """Start or resume a stream in which ``process_batch`` writes each batch to its own release.

    The release also records the batch ID. If Spark replays a batch after a restart, the recorded ID
    shows whether it was already published, so it is neither lost nor written twice.
    """
    spark = warehouse.spark
    checkpoints = warehouse.root / "_streams"
    if warehouse.mark(name) is not None and not checkpoints.contains(name):
        raise RuntimeError(
            f"stream {name} has published batches, but its checkpoint is gone"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_published_id = warehouse.mark(name)
        if last_published_id is None or batch_id > last_published_id:
            with scratch_scope(spark), warehouse.release() as release:
                process_batch(batch_df, release)
                release.mark(name, batch_id)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.start(checkpointLocation=(checkpoints / name).path)
