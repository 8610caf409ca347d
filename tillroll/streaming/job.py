"""A streaming job that is defined but not yet running."""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.session import shuffle_tasks_set_to


@dataclass(frozen=True)
class StreamJob:
    """A streaming query definition and its sink.

    Spark permanently fixes the number of state partitions to the session's shuffle partition count
    and commits each one after every micro-batch. Use ``state_tasks`` to override the count when
    the state is small.
    """

    spark: SparkSession
    writer: DataStreamWriter
    state_tasks: int | None = None

    @classmethod
    def for_each_batch(
        cls, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> "StreamJob":
        """Build a job that calls ``process_batch`` with each micro-batch and its ID.

        A batch may be reprocessed after a failure.
        """
        return cls(
            stream_df.sparkSession, stream_df.writeStream.foreachBatch(process_batch)
        )

    def run(self, checkpoint_uri: str, every: str | None = None) -> None:
        """Run the query from its checkpoint, and raise if it fails.

        By default the query stops after processing all available data. If ``every`` is a trigger
        interval such as ``"5 minutes"``, it keeps running.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        num_partitions = self.state_tasks
        with (
            shuffle_tasks_set_to(self.spark, num_partitions)
            if num_partitions
            else nullcontext()
        ):
            query = self.writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_uri
            )
        query.awaitTermination()
