"""Base class for streaming jobs, with checkpointing and scheduled or continuous execution.

Corrections can arrive months late and must still be applied, so no job sets a watermark. State
that grows with the data is kept in Parquet tables, and each batch reads only affected partitions.
Spark's state store holds only aggregates that are roughly the size of the result.
"""

import copy
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.plans.maintenance import compact
from tillbook.schemas import SALES
from tillbook.session import changed_settings
from tillbook.sources.landing import Landing
from tillbook.sources.parquet import WEEK, Period, PeriodTable

logger = logging.getLogger(__name__)


class StreamJob(ABC):
    """Incrementally updates a stored result from the CSV files in a landing folder.

    The job's checkpoint and tables are stored under ``folder``. Restarting with the same folder
    resumes from the checkpoint, and the result does not depend on how files were batched.
    """

    output_mode: ClassVar[str] = "append"
    batches_per_compaction: ClassVar[int] = 100
    settings: ClassVar[Mapping[str, str]] = {
        # Even small batches write to many partitions, which a single task would do sequentially.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }

    def __init__(
        self,
        spark: SparkSession,
        source: Landing | str,
        folder: str,
        period: Period = WEEK,
    ):
        self.spark = spark
        self.source = Landing.of(source)
        self.folder = folder
        self.period = period

    def catch_up(self) -> Self:
        """Process all available files and stop. Intended for scheduled runs."""
        self._start(self._update_with_settings, availableNow=True).awaitTermination()
        return self

    def follow(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Process new files in the background until the returned query is stopped.

        Hidden files that arrive while it runs are skipped, and every batch logs a warning until
        they are renamed. They do not fail the query, since they may be uploads in progress.
        """
        return self._start(self._update_and_warn, processingTime=trigger_interval)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def stream(self) -> DataFrame:
        """Return the input stream for ``update``. Defaults to raw sales from the landing folder."""
        return self.source.stream(self.spark, SALES)

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since Spark replays interrupted batches."""

    def table(self, name: str, schema: StructType) -> PeriodTable:
        """Return the named table in the job's folder."""
        return PeriodTable(self.spark, f"{self.folder}/{name}", schema, self.period)

    def growing_table(
        self, name: str, schema: StructType, batch_id: int
    ) -> PeriodTable:
        """Return an append-only table, compacting it every ``batches_per_compaction`` batches."""
        table = self.table(name, schema)
        if batch_id % self.batches_per_compaction == 0:
            compact(table)
        return table

    def _start(
        self, process_batch: Callable[[DataFrame, int], None], **trigger: bool | str
    ) -> StreamingQuery:
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        # A query copies the session's settings at startup, so they can be restored afterwards.
        with changed_settings(self.spark, self.settings):
            return writer.start()

    def _update_and_warn(self, batch: DataFrame, batch_id: int) -> None:
        self._update_with_settings(batch, batch_id)
        if hidden_paths := self.source.hidden_deliveries(self.spark):
            message = "%d files in %s are not read until they are renamed: %s"
            logger.warning(
                message, len(hidden_paths), self.source.folder, hidden_paths[:10]
            )

    def _update_with_settings(self, batch: DataFrame, batch_id: int) -> None:
        """Run ``update`` with the batch's session, since only it has the query's settings."""
        job = copy.copy(self)
        job.spark = batch.sparkSession
        job.update(batch, batch_id)
