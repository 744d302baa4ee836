"""Base classes for streaming jobs: file ingestion, state management and change log writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.schemas import RAW_SCHEMAS
from tillhouse.storage.changelog import ChangeLog, MergeFunction
from tillhouse.storage.files import join_path, pin_settings

# Keep state on disk instead of on the heap, and checkpoint only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class LandingZone:
    """A folder in which each raw table's Parquet files arrive under `<folder>/<table>`.

    Attributes:
        interval: trigger interval, such as "1 minute". If unset, the job processes the available
            files and then stops.
        files_per_batch: maximum files per micro-batch, so a backlog is processed incrementally.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int = 1_000

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a raw table as a stream, using its declared schema."""
        reader = spark.readStream.schema(RAW_SCHEMAS[table]).options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(join_path(self.folder, table))

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start a query that resumes from `checkpoint_dir`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@dataclass(eq=False)
class StreamingJob(ABC):
    """Base class for a job that stores its checkpoint, state and tables in `folder`.

    `state_partitions` defaults to one per core and is fixed when the job first starts. The
    attributes named in `pinned` determine the state layout, so changing them later is rejected.
    """

    spark: SparkSession
    folder: str
    state_partitions: int = 0

    output_mode: ClassVar[str] = "update"
    pinned: ClassVar[tuple[str, ...]] = ()

    @property
    @abstractmethod
    def log(self) -> ChangeLog:
        """The change log that stores the job's output."""

    @abstractmethod
    def changes(self, landing: LandingZone) -> DataFrame:
        """Return the stream of new or changed rows."""

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch of `changes` under its batch id."""
        self.log.append(batch_df, batch)

    def read(self) -> DataFrame:
        """Read the output as of the last committed batch."""
        return self.log.read()

    def start(self, landing: LandingZone) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        pinned_values = ", ".join(
            f"{name}={getattr(self, name)}" for name in self.pinned
        )
        pin_settings(self.spark, self.folder, f"{type(self).__name__}({pinned_values})")
        num_partitions = (
            self.state_partitions or self.spark.sparkContext.defaultParallelism
        )
        settings = {
            **STATE_STORE_CONF,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        writer = self.changes(landing).writeStream.outputMode(self.output_mode)
        checkpoint_dir = join_path(self.folder, "checkpoint")
        with _temporary_session_conf(self.spark, settings):
            return landing.start(writer.foreachBatch(self.apply), checkpoint_dir)

    def _log(
        self, name: str, schema: str, merge_fn: MergeFunction | None = None
    ) -> ChangeLog:
        return ChangeLog(self.spark, join_path(self.folder, name), schema, merge_fn)


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings only while a query starts, since it copies them at startup."""
    with _QUERY_START_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
