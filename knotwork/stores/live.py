"""Stores that ingest call logs from batch jobs and streams, applying each call exactly once.

Each batch of calls is first checked against `APPLIED_CALLS`, the ids of all calls ingested so far, and against
`SETTLED_CHANGES`, the latest call for each key. Changes that are new and not superseded are appended to
`PENDING_CHANGES`, which is merged with `ROWS` on read. Streams stop there. Batch jobs also settle the pending changes
by rewriting the partitions of `ROWS` that contain their keys. Batches may therefore be split, late, overlapping or
replayed in any way, and the store always equals its seed with all delivered calls applied in call id order.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.functions.times import is_retained_after_purge
from knotwork.operators.changes import CALL_ID, ChangeRules, CallBatch, fold_receipts
from knotwork.plans.frames import conform_to_schema, union_all
from knotwork.plans.scratch import materialize_with_metric, release
from knotwork.sources.schemas import LONG, columns
from knotwork.sources.snapshots import Snapshot, Table, folder_of_row
from knotwork.stores.base import REJECTED_CALLS, ROWS, Store
from knotwork.stores.layout import (
    PartitionLayout,
    bloom_filter_options,
    compute_bucket_count,
)

APPLIED_CALLS = "applied_calls"
PENDING_CHANGES = "pending_changes"
SETTLED_CHANGES = "settled_changes"
RowFilter = Callable[[DataFrame], DataFrame]


class LiveStore(Store, ABC):
    """A store that is updated from a call log.

    Call ids are unique for the lifetime of the store; a different call that reuses a known id is quarantined.
    Purges and other changes without call ids take effect after all calls ingested so far. Methods that accept
    `start_from` seed a missing store with those rows, which avoids writing them twice.
    """

    rules: ClassVar[ChangeRules]
    layout: ClassVar[PartitionLayout]

    def take_in(self, calls: DataFrame) -> None:
        """Ingest calls with append-only writes, so the cost scales with the batch size rather than the store size."""
        self._deliver(calls)

    def apply_calls(
        self, calls: DataFrame, *, start_from: DataFrame | None = None
    ) -> None:
        """Apply new calls, quarantine invalid ones, and merge the pending changes."""
        self._deliver(calls, start_from)
        self.settle()

    def settle(self) -> None:
        """Merge the pending changes into their partitions to avoid merging on read."""
        if self.snapshot().folders(PENDING_CHANGES):
            self._change(
                lambda before: before.folders(PENDING_CHANGES) and self._rewrite(before)
            )

    def compact(self) -> None:
        """Compact every table into as few folders as its size requires. Only compaction merges appended folders."""

        def rewrite(before: Snapshot) -> None:
            compactors = {
                APPLIED_CALLS: fold_receipts,
                REJECTED_CALLS: lambda rejected: rejected.distinct(),
            }
            logs = {
                name: compactor(before[name])
                for name, compactor in compactors.items()
                if len(before.folders(name)) > 1
            }
            if (change_markers := self._all_marks(before)) is not None:
                logs[SETTLED_CHANGES] = self.rules.fold(change_markers).orderBy(CALL_ID)
            self._publish(before, self._stage(before, self._stored_rows(before)), logs)

        self._change(rewrite)

    def read_with_call_ids(self, version_no: int | None = None) -> DataFrame:
        """Return the same rows as `read`, with the `call_id` of each row written by a call."""
        return self._rows_of(self._edition(version_no))

    @abstractmethod
    def _writing_calls(self, log: DataFrame) -> DataFrame:
        """Return the log's non-read calls, with their declared columns and a `call_id`."""

    @abstractmethod
    def _changes_of(self, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the changes made by valid calls, and the rejected calls with their `reason`."""

    def _delivery_settings(
        self, before: Snapshot, min_call_id: int, start_from: DataFrame | None
    ) -> dict[str, Any]:
        """Return the settings to update when a batch is ingested."""
        return {}

    def _shown_columns(self, snapshot: Snapshot) -> list[str]:
        """Return the store's output columns as SQL expressions over the stored columns."""
        return self.schema.names

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, *columns(**{CALL_ID: LONG})])

    def _settled_rows(
        self, snapshot: Snapshot, start_from: DataFrame | None = None
    ) -> DataFrame:
        if start_from is None or snapshot.version:
            return snapshot[ROWS]
        return conform_to_schema(
            start_from.select(*self.schema.names), self._stored_schema()
        )

    def _stored_rows(
        self, snapshot: Snapshot, start_from: DataFrame | None = None
    ) -> DataFrame:
        rows = self._settled_rows(snapshot, start_from)
        pending = self._pending(snapshot)
        return rows if pending is None else self.rules.applied(rows, pending)

    def _rows_of(self, snapshot: Snapshot) -> DataFrame:
        return self._stored_rows(snapshot).selectExpr(
            *self._shown_columns(snapshot), CALL_ID
        )

    def _sql_of(self, snapshot: Snapshot) -> str:
        rows_sql = snapshot.sql(ROWS)
        if snapshot.folders(PENDING_CHANGES):
            rows_sql = self.rules.applied_sql(
                rows_sql, snapshot.sql(PENDING_CHANGES), self._stored_schema().names
            )
        return f"SELECT {', '.join(self._shown_columns(snapshot))} FROM ({rows_sql})"

    def _read_near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `keys`. Other partitions are pruned without listing their files."""
        snapshot = self.snapshot()
        return self._rows_of(
            _restrict_to_folders(snapshot, self._folders_with(snapshot, keys))
        ).drop(CALL_ID)

    def _folders_with(self, snapshot: Snapshot, keys: DataFrame) -> set[str]:
        return self.layout.folders_with(keys, snapshot.folders(ROWS))

    def _pending(self, snapshot: Snapshot) -> DataFrame | None:
        folders = snapshot.folders(PENDING_CHANGES)
        return (
            None
            if not folders
            else (
                snapshot[PENDING_CHANGES]
                if len(folders) == 1
                else self.rules.fold(snapshot[PENDING_CHANGES])
            )
        )

    def _all_marks(self, snapshot: Snapshot) -> DataFrame | None:
        names = [
            name
            for name in (SETTLED_CHANGES, PENDING_CHANGES)
            if snapshot.folders(name)
        ]
        return (
            union_all(self.rules.marks(snapshot[name]) for name in names)
            if names
            else None
        )

    def _deliver(
        self, log: DataFrame, start_from: DataFrame | None = None
    ) -> tuple[Snapshot, Table]:
        """Ingest a call log. Return the snapshot it was applied to and the changes that took effect."""
        # Read the log only once: if it grew between two reads, unapplied calls would be recorded as applied.
        calls, min_call_id = materialize_with_metric(
            self._writing_calls(log), F.coalesce(F.min(CALL_ID), F.lit(0))
        )
        # Both history tables are sorted by call id, so the scan can skip everything older than this batch.
        is_recent = F.col(CALL_ID) >= min_call_id

        def ingest(before: Snapshot) -> tuple[Snapshot, Table]:
            applied = (
                before[APPLIED_CALLS].filter(is_recent)
                if before.folders(APPLIED_CALLS)
                else None
            )
            batch = CallBatch(calls, applied)
            changes, rejected = self._changes_of(batch.new_calls)
            changes = self.rules.fold(changes)
            if (change_markers := self._all_marks(before)) is not None:
                changes = self.rules.newer_than(
                    changes, change_markers.filter(is_recent)
                )
            rejected = rejected.union(
                conform_to_schema(batch.misnumbered_calls, rejected.schema).distinct()
            )
            parts = before.stage_parts(
                {
                    PENDING_CHANGES: changes,
                    APPLIED_CALLS: batch.receipts,
                    REJECTED_CALLS: rejected,
                }
            )
            batch.release()

            settings = self._delivery_settings(before, min_call_id, start_from)
            if start_from is not None and not before.version:
                self._rewrite(before.draft(parts, **settings), start_from=start_from)
            elif APPLIED_CALLS not in before.tables or any(
                part.folders for part in parts.values()
            ):
                before.append(parts, **settings)
            return before, parts[PENDING_CHANGES]

        try:
            return self._change(ingest)
        finally:
            release(calls)

    def _rewrite(
        self,
        before: Snapshot,
        stale_folders: Collection[str] = (),
        keep: RowFilter = lambda rows: rows,
        *,
        added: Sequence[DataFrame] = (),
        start_from: DataFrame | None = None,
        tables: Mapping[str, Table] | None = None,
        version_no: int | None = None,
    ) -> Snapshot:
        """Merge pending changes, filter with `keep`, and insert `added`. Rows to drop must be in `stale_folders`."""
        inputs = [conform_to_schema(rows, self._stored_schema()) for rows in added]
        if (pending := self._pending(before)) is not None:
            stale_folders = {
                *stale_folders,
                *self._folders_with(before, self.rules.displacing(pending)),
            }
        pruned_snapshot = _restrict_to_folders(before, stale_folders)
        rows = union_all(
            [keep(self._stored_rows(pruned_snapshot, start_from)), *inputs]
        )
        inputs += [self._settled_rows(pruned_snapshot, start_from)] + (
            [] if pending is None else [before[PENDING_CHANGES]]
        )
        max_row_count = union_all(df.select(F.lit(1)) for df in inputs).count()
        staged = self._stage(
            before, rows, compute_bucket_count(max_row_count, stale_folders)
        )
        folders = before.tables[ROWS].without(stale_folders).folders + staged.folders
        return self._publish(
            before, replace(staged, folders=folders), tables, version_no
        )

    def _remove_where(self, condition: Column, **options: Any) -> None:
        """Delete the rows matching `condition`. A single column-pruned scan finds the affected partitions."""

        def remove(before: Snapshot) -> None:
            stale_folders = _find_matching_folders(before, condition)
            self._rewrite(
                before,
                stale_folders,
                lambda rows: rows.filter(~condition.eqNullSafe(True)),
                **options,
            )

        self._change(remove)

    def _remove_keys(self, keys: DataFrame, keep: RowFilter) -> None:
        self._change(
            lambda before: self._rewrite(before, self._folders_with(before, keys), keep)
        )

    def _stage(
        self, before: Snapshot, rows: DataFrame, bucket_count: int | None = None
    ) -> Table:
        rows = conform_to_schema(rows, self._stored_schema())
        partitioned = self.layout.arrange(
            rows, bucket_count or compute_bucket_count(rows.count())
        )
        staged = before.stage(
            partitioned, options=bloom_filter_options(self.layout.hashed)
        )
        return replace(staged, schema=self._stored_schema())

    def _start_over(
        self,
        before: Snapshot,
        rows: DataFrame,
        tables: Mapping[str, DataFrame] | None = None,
        **settings: Any,
    ) -> Snapshot:
        history_tables = before.tables.keys() & {
            APPLIED_CALLS,
            PENDING_CHANGES,
            SETTLED_CHANGES,
        }
        reset_snapshot = before.draft(
            {name: Table(before.tables[name].schema) for name in history_tables}
        )
        return super()._start_over(reset_snapshot, rows, tables, **settings)

    def _publish(
        self,
        before: Snapshot,
        rows: Table,
        tables: Mapping[str, DataFrame | Table] | None = None,
        version_no: int | None = None,
    ) -> Snapshot:
        tables = dict(tables or {})
        if (pending := self._pending(before)) is not None:
            tables[PENDING_CHANGES] = Table(pending.schema)
            if SETTLED_CHANGES not in tables:
                change_markers = self.rules.marks(pending).sortWithinPartitions(CALL_ID)
                tables |= before.extended(
                    before.stage_parts({SETTLED_CHANGES: change_markers})
                )
        return super()._publish(before, rows, tables, version_no)


class ExpiringStore(LiveStore):
    """A store whose rows have an `expires_at`. Reads skip expired rows; only a purge removes them."""

    def purge(
        self,
        as_of: datetime | None = None,
        *,
        start_from: DataFrame | None = None,
        version_no: int | None = None,
    ) -> None:
        """Delete rows that expired strictly before `as_of` (default: now). Call `reclaim` to free their storage."""
        self._remove_where(
            ~is_retained_after_purge(as_of or datetime.now(UTC)),
            start_from=start_from,
            version_no=version_no,
        )


def _find_matching_folders(snapshot: Snapshot, condition: Column) -> set[str]:
    if not snapshot.folders(ROWS):
        return set()
    return {
        folder
        for (folder,) in snapshot[ROWS]
        .filter(condition)
        .select(folder_of_row())
        .distinct()
        .collect()
    }


def _restrict_to_folders(snapshot: Snapshot, folders: Collection[str]) -> Snapshot:
    """Return the snapshot with its `ROWS` table restricted to the given partition folders."""
    return snapshot.draft(
        {ROWS: replace(snapshot.tables[ROWS], folders=tuple(sorted(folders)))}
    )
