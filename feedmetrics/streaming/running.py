"""Start streaming queries with checkpointing so they can resume after a restart."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmetrics.session import overridden
from feedmetrics.sources.storage import StoragePath

# On a local filesystem, Spark's default manager spawns several shell processes per checkpoint file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to `output/checkpoint`.

    With a `trigger_interval` such as "1 minute", the query polls for new files at that interval
    until stopped. Otherwise, it processes all available files and terminates.
    """
    checkpoint_path = str(StoragePath(spark, f"{output}/checkpoint"))
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with overridden(
        spark, _LOCAL_CHECKPOINT_SETTINGS if checkpoint_path.startswith("file:") else {}
    ):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
