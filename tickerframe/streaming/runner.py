"""Source, sink and trigger configuration shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerframe.plans.datasets import Datasets
from tickerframe.sources.tables import BatchId
from tickerframe.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that read from a landing folder and write to a warehouse.

    Late data is always accepted, so there is no watermark. State that would grow unbounded is kept in
    warehouse tables instead of the state store. Each table records its last committed batch, so
    replaying a batch after a restart is idempotent.

    Attributes:
        data: The landing tables, settings and classifier.
        warehouse: Stores the output tables and streaming checkpoints.
        files_per_batch: Maximum number of files read from a table per micro-batch.
        every: A trigger interval such as ``"1 minute"``. If unset, the query stops after processing available data.
        file_age_days: Maximum file age in days, relative to the newest file; see ``Landing.stream``.
    """

    data: Datasets
    warehouse: Warehouse
    files_per_batch: int | None = None
    every: str | None = None
    file_age_days: int = 400

    def read(self, table: str) -> DataFrame:
        """Read a landing table as a streaming DataFrame."""
        return self.data.landing.stream(table, self.files_per_batch, self.file_age_days)

    def start(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, BatchId], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the streaming query ``name``, passing each micro-batch of ``df`` to ``process_batch``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{name}")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_number: process_batch(
                    batch_df, BatchId(name, batch_number)
                )
            )
            .start()
        )
