"""Base class and helpers for streaming jobs with exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termloom.plans.frames import literal_frame
from termloom.plans.parallel import run_concurrently
from termloom.sources.batches import BatchLog, BatchWriter


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder shared by all executors.

    When restarted on the same folder, the job resumes from its checkpoint. Spark may then replay the
    last micro-batch; writes are idempotent because committed batches are not applied again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = BatchLog(spark, f"{folder}/tables")

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Trigger a micro-batch every ``interval``, or by default process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream).writeStream.outputMode("update").trigger(**trigger)
        )
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
            .start()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and block until the queries terminate."""
        run_concurrently(
            self.spark, *(query.awaitTermination for query in self.start(stream))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: BatchWriter) -> None:
        """Process one micro-batch and write its output to the job's tables."""

    def publish(self) -> None:
        """Refresh outputs outside the job's tables. Runs after every micro-batch, including replays."""

    def stored(self, table: str, schema: str) -> DataFrame:
        """Read a table as of the last committed batch, or return an empty DataFrame if not yet written."""
        if self.log.increments(table):
            return self.log.read(table)
        return literal_frame(self.spark, [], schema)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.log.finished:
            # Consume the replayed batch: stateful operators only commit their state when it is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            with self.log.writing(batch_id) as batch:
                self.apply(batch_df, batch)
        self.publish()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    repeated row does not skew one task. The timestamp is fixed per batch and stable across replays.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_first")
    )
    return flagged.where("is_first").drop("is_first")
