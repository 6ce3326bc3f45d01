"""Base classes for streaming sinks and targets.

A watermark would drop late calls, and without one, state would grow unbounded in executor memory, so state is stored in
tables instead. Each micro-batch appends a small part to each table, and a *compactor* reduces any set of parts to the
rows still needed. Compactors are commutative and associative, and duplicate calls have no effect. The result is
therefore the same regardless of late calls, batch sizes, or batches replayed after a restart.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knotwork.plans.frames import empty_frame
from knotwork.sources.snapshots import Reclaimed, Snapshot, retry_on_conflict

Compactor = Callable[[DataFrame], DataFrame]
REJECTED_CALLS = "refused_calls"
# PySpark initializes its callbacks lazily, which is not thread-safe when streams start concurrently.
_CALLBACK_SETUP_LOCK = Lock()


class StreamSink(ABC):
    """A streaming sink stored at `path`. Writes are append-only, so their cost scales with the batch size."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Process one batch of calls, updating all tables atomically."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def compact(self) -> Reclaimed:
        """Merge the appended parts and reclaim storage. Safe to call while the stream is running."""

    @abstractmethod
    def _has_begun(self) -> bool:
        """Return whether a batch has initialized the tables."""

    def start(
        self, stream: DataFrame, progress: str = "progress", **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint subfolder `progress`. `trigger` is passed to the writer."""
        with _CALLBACK_SETUP_LOCK:
            writer = stream.writeStream.foreachBatch(lambda batch, _: self.apply(batch))
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.path}/{progress}"
        )

    def catch_up(
        self, stream: DataFrame, progress: str = "progress", *, compact: bool = False
    ) -> DataFrame:
        """Process all available data, stop, optionally compact, and return the result."""
        self.start(stream, progress, availableNow=True).awaitTermination()
        if not self._has_begun():
            self.apply(empty_frame(self.spark, stream.schema))
        if compact:
            self.compact()
        return self.read()

    def _snapshot(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.path)


class StreamTarget(StreamSink, ABC):
    """A result derived from a stream and stored as tables, each with its own compactor."""

    @abstractmethod
    def _folds(self) -> Mapping[str, Compactor]:
        """Return the compactor for each table."""

    @abstractmethod
    def _changes(self, batch: DataFrame, before: Snapshot) -> Mapping[str, DataFrame]:
        """Return the rows to append to each table for a batch."""

    def apply(self, batch: DataFrame) -> None:
        def append(before: Snapshot) -> None:
            compacted = {
                name: self._folds()[name](df)
                for name, df in self._changes(batch, before).items()
            }
            before.append(before.stage_parts(compacted))

        retry_on_conflict(self._snapshot, append)

    def compact(self) -> Reclaimed:
        def rewrite(before: Snapshot) -> None:
            compactors = {
                name: compactor
                for name, compactor in self._folds().items()
                if len(before.folders(name)) > 1
            }
            before.publish_past_appends(
                {
                    name: compactor(before[name])
                    for name, compactor in compactors.items()
                }
            )

        retry_on_conflict(self._snapshot, rewrite)
        return retry_on_conflict(self._snapshot, Snapshot.retain)

    def table(self, name: str) -> DataFrame:
        """Return the compacted rows of the named table."""
        snapshot = self._snapshot()
        return (
            snapshot[name]
            if len(snapshot.folders(name)) <= 1
            else self._folds()[name](snapshot[name])
        )

    def _has_begun(self) -> bool:
        return self._folds().keys() <= self._snapshot().tables.keys()


def make_log_compactor(sort_column: str) -> Compactor:
    """Return a compactor that deduplicates rows and sorts each partition by `sort_column` for fast range scans."""
    return lambda df: df.distinct().sortWithinPartitions(sort_column)


def read_log_in_range(
    before: Snapshot, table_name: str, df: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Return the logged rows whose integer `column` is within `margin` of that column's min/max range in `df`."""
    if table_name not in before.tables:
        return df.limit(0)
    lower_bound, upper_bound = df.agg(
        F.min(column) - margin, F.max(column) + margin
    ).first()
    return before[table_name].filter(F.col(column).between(lower_bound, upper_bound))


def filter_unlogged_rows(
    before: Snapshot, table_name: str, df: DataFrame, id_column: str
) -> DataFrame:
    """Return the rows of `df` whose id is not yet in the log."""
    logged_ids = read_log_in_range(before, table_name, df, id_column).select(id_column)
    return df.join(
        logged_ids.join(df.select(id_column), id_column, "left_semi"),
        id_column,
        "left_anti",
    )
