"""Base classes for single-table stores."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.operators.embeddings import vector_rejection_reason
from knotwork.plans.frames import conform_to_schema
from knotwork.sources.catalog import View
from knotwork.sources.schemas import DEFAULT_VECTOR_SIZE
from knotwork.sources.snapshots import (
    Reclaimed,
    RemovedVersionError,
    Result,
    Snapshot,
    Table,
    retry_on_conflict,
)
from knotwork.stores.names import StoreViews

ROWS = "rows"
REJECTED_CALLS = "refused_calls"
REJECTED_ROWS = "refused_rows"
# Readers that started before a commit still need the previous version.
DEFAULT_RETAINED = 2


class Store:
    """A table stored at `path`. Each write publishes a new snapshot, so readers never see a partial write.

    Writers use optimistic concurrency: on a conflict, the write is retried against the latest snapshot. Snapshots
    published by batch writes are tracked in the `editions` setting and stay readable until `reclaim` expires them.
    """

    kind: ClassVar[str]
    schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._names = StoreViews(
            spark, path, lambda snapshot, _: self._sql_of(snapshot)
        )

    def exists(self) -> bool:
        """Return whether the store has been created."""
        return ROWS in self.snapshot().tables

    def create(self) -> Self:
        """Create an empty store if it does not exist."""
        if not self.exists():
            self._change(lambda before: before.version or before.publish({}))
        return self

    def seed(self, rows: DataFrame) -> None:
        """Create the store from an export if it does not exist."""
        self._change(lambda before: before.version or self._start_over(before, rows))

    def register(self, name: str, database: str | None = None) -> Self:
        """Register the store as a SQL view, creating an empty store if needed. Idempotent."""
        self._change(
            lambda before: self._names.claim(
                before, {View.named(self.spark, name, database): ROWS}
            )
        )
        return self

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, including the quarantine tables `REJECTED_CALLS` and `REJECTED_ROWS`."""
        return Snapshot.latest(self.spark, self.path)

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one published as `version_no`. Later writes do not affect the result."""
        return self._rows_of(self._edition(version_no)).select(*self.schema.names)

    def version_numbers(self) -> list[int]:
        """Return the `version_no` of each retained snapshot that has one, oldest first."""
        return [
            version_no
            for version_no, _ in self.snapshot().settings.get("editions", [])
            if version_no is not None
        ]

    def load(self, rows: DataFrame) -> None:
        """Overwrite the store with the valid records in `rows`."""
        self.restore(rows)

    def restore(self, rows: DataFrame) -> None:
        """Overwrite the store with an export, without validation. Previously applied logs can then be replayed."""
        self._change(lambda before: self._start_over(before, rows))

    def clear(self) -> None:
        """Truncate the store, preserving its schema. No stored rows are read or written."""
        self._change(lambda before: self._publish(before, Table(self._stored_schema())))

    def reclaim(self, retain: int = 1) -> Reclaimed:
        """Expire all but the current state and the latest `retain` batch snapshots. See `Snapshot.retain`."""
        if retain < 1:
            raise ValueError("At least one version must be retained")

        def expire_snapshots(before: Snapshot) -> Reclaimed:
            # A writer may have failed after publishing but before updating the views.
            self._names.repoint()
            retained_editions = before.settings.get("editions", [])[-retain:]
            return before.retain(
                [version for _, version in retained_editions],
                editions=retained_editions,
            )

        return (
            retry_on_conflict(self._open, expire_snapshots)
            if self.exists()
            else Reclaimed(0, 0, [])
        )

    def _initial_settings(self) -> dict[str, Any]:
        return {"kind": self.kind}

    def _stored_schema(self) -> StructType:
        return self.schema

    def _rows_of(self, snapshot: Snapshot) -> DataFrame:
        return snapshot[ROWS]

    def _sql_of(self, snapshot: Snapshot) -> str:
        """Return the SQL query equivalent to `read`."""
        return snapshot.sql(ROWS)

    def _stage(self, before: Snapshot, rows: DataFrame) -> Table:
        """Stage `rows` as the full contents of the store."""
        return before.stage(rows)

    def _edition(self, version_no: int | None) -> Snapshot:
        latest = self.snapshot()
        if version_no is None:
            return latest
        if version_no not in (versions := dict(latest.settings.get("editions", []))):
            raise RemovedVersionError(
                f"{self.path} does not retain a version {version_no}"
            )
        return Snapshot.at(self.spark, self.path, versions[version_no])

    def _open(self) -> Snapshot:
        """Return the base snapshot for a write. A missing store reads as empty and is only created on commit."""
        snapshot = self.snapshot()
        tables = {ROWS: Table(self._stored_schema()), **snapshot.tables}
        return replace(
            snapshot,
            tables=tables,
            settings=self._initial_settings() | snapshot.settings,
        )

    def _change(self, transaction: Callable[[Snapshot], Result]) -> Result:
        result = retry_on_conflict(self._open, transaction)
        self._names.repoint()
        return result

    def _start_over(
        self,
        before: Snapshot,
        rows: DataFrame,
        tables: Mapping[str, DataFrame] | None = None,
        **settings: Any,
    ) -> Snapshot:
        """Publish a batch snapshot that overwrites the entire store with `rows`."""
        replacements = {
            ROWS: self._stage(before, conform_to_schema(rows, self.schema)),
            **(tables or {}),
        }
        return before.publish(replacements, **self._next_edition(before), **settings)

    def _publish(
        self,
        before: Snapshot,
        rows: Table,
        tables: Mapping[str, DataFrame | Table] | None = None,
        version_no: int | None = None,
    ) -> Snapshot:
        """Publish a batch snapshot that replaces the store's contents as of `before` with `rows`."""
        replacements = {ROWS: rows, **(tables or {})}
        return before.publish_past_appends(
            replacements, lambda latest: self._next_edition(latest, version_no)
        )

    @staticmethod
    def _next_edition(
        before: Snapshot, version_no: int | None = None
    ) -> dict[str, Any]:
        return {
            "editions": [
                *before.settings.get("editions", []),
                (version_no, before.version + 1),
            ]
        }


class VectorStore(Store):
    """A store with an `embedding` column whose dimension is fixed when the store is created."""

    def __init__(
        self, spark: SparkSession, path: str, vector_size: int = DEFAULT_VECTOR_SIZE
    ):
        super().__init__(spark, path)
        self._size_if_new = vector_size

    @property
    def vector_size(self) -> int:
        """The embedding dimension."""
        return self.snapshot().settings.get("vector_size", self._size_if_new)

    def load(self, rows: DataFrame) -> None:
        """Overwrite the store, quarantining rows with malformed vectors along with a `reason`. Nulls are allowed."""
        validated_df = conform_to_schema(rows, self.schema).withColumn(
            "reason", vector_rejection_reason(F.col("embedding"), self.vector_size)
        )
        valid_df = validated_df.filter(F.col("reason").isNull())
        rejected_df = validated_df.filter(F.col("reason").isNotNull())
        self._change(
            lambda before: self._start_over(
                before, valid_df, {REJECTED_ROWS: rejected_df}
            )
        )

    def _initial_settings(self) -> dict[str, Any]:
        return super()._initial_settings() | {"vector_size": self._size_if_new}
