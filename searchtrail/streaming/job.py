"""Base class for starting, draining and resuming streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Incrementally updates tables from the micro-batches of one stream.

    The tables are tied to the checkpoint they were first written with; keep the two together.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of the batches processed so far."""

    def start(
        self, stream: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from `checkpoint`, at an `interval` such as `"5 minutes"` or until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, checkpoint).awaitTermination()
        return self.result()
