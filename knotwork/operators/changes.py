"""Idempotent, order-independent processing of calls and the changes they make."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import union_all
from knotwork.plans.scratch import release
from knotwork.plans.skew import (
    broadcast_if_small,
    first_per_key,
    join_skewed,
    materialize_with_size,
)

CALL_ID = "call_id"


class CallBatch:
    """A batch of calls, deduplicated against `applied_receipts`: the `call_id` and `digest` of each earlier call.

    `new_calls` have not been seen before. `misnumbered_calls` have a null id or reuse the id of a different call, as
    given by their `reason`. `receipts` covers the calls in both that have an id. Duplicates of earlier calls are
    excluded from all three.
    """

    def __init__(self, calls: DataFrame, applied_receipts: DataFrame | None):
        unseen = calls.withColumn("digest", F.xxhash64(*calls.columns))
        is_reused = F.lit(False)
        self._known = None
        if applied_receipts is not None:
            receipts_by_id = applied_receipts.join(
                calls.select(CALL_ID).distinct(), CALL_ID, "left_semi"
            ).groupBy(CALL_ID)
            self._known, size = materialize_with_size(
                receipts_by_id.agg(F.collect_set("digest").alias("digests"))
            )
            is_reused = F.col("digests").isNotNull()
            unseen = join_skewed(
                unseen, broadcast_if_small(self._known, size), CALL_ID, "left"
            )
            unseen = unseen.filter(
                ~is_reused | ~F.array_contains("digests", F.col("digest"))
            )
        has_id = F.col(CALL_ID).isNotNull()
        reason = (
            F.when(has_id, "reused_call_id").otherwise("no_call_id").alias("reason")
        )
        self.new_calls = unseen.filter(has_id & ~is_reused).select(*calls.columns)
        self.misnumbered_calls = unseen.filter(~has_id | is_reused).select(
            *calls.columns, reason
        )
        self.receipts = (
            unseen.filter(has_id)
            .select(CALL_ID, "digest")
            .sortWithinPartitions(CALL_ID)
        )

    def release(self) -> None:
        """Release the scratch table backing the three DataFrames. Call this only after they have been written."""
        release(self._known)


def fold_receipts(receipts: DataFrame) -> DataFrame:
    """Deduplicate receipts and sort them by call id."""
    return receipts.distinct().orderBy(CALL_ID)


@dataclass(frozen=True)
class ChangeRules:
    """Last-write-wins rules for merging changes into stored rows.

    A change is a row with a `call_id` and an `op`: set or delete for its `key`, or clear for its whole `scope`.
    """

    key: tuple[str, ...]
    scope: str | None = None

    def fold(self, changes: DataFrame) -> DataFrame:
        """Compact changes to the latest one per key, dropping those whose scope was cleared later."""
        return self._since_clears(
            first_per_key(changes, self.key, F.desc(CALL_ID)), changes
        )

    def applied(self, rows: DataFrame, compacted: DataFrame) -> DataFrame:
        """Merge compacted changes into the stored rows. A row with a null `call_id` predates any clear."""
        unaffected = (
            rows
            if self._only_adds
            else rows.join(compacted.select(*self.key), list(self.key), "left_anti")
        )
        return union_all(
            [self._since_clears(unaffected, compacted), self.written(compacted)]
        ).select(*rows.columns)

    def applied_sql(
        self, rows_sql: str, changes_sql: str, columns: Sequence[str]
    ) -> str:
        """Build the SQL equivalent of `applied` for use in a view. The changes need not be compacted."""
        key_list = ", ".join(self.key)
        select_list = ", ".join(columns)
        ranked = f"SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY {CALL_ID} DESC) AS age FROM ({changes_sql})"
        anti_join = (
            ""
            if self._only_adds
            else f"LEFT ANTI JOIN ({changes_sql}) USING ({key_list})"
        )
        merged = f"SELECT {select_list} FROM ({rows_sql}) {anti_join}"
        merged += f" UNION ALL SELECT {select_list} FROM ({ranked}) WHERE age = 1 AND op = 'set'"
        if self.scope is None:
            return merged
        clears = f"SELECT {self.scope}, max({CALL_ID}) AS cleared_at FROM ({changes_sql}) WHERE op = 'clear' GROUP BY ALL"
        is_retained = f"cleared_at IS NULL OR {CALL_ID} > cleared_at"
        return f"SELECT {select_list} FROM ({merged}) LEFT JOIN ({clears}) USING ({self.scope}) WHERE {is_retained}"

    @staticmethod
    def written(compacted: DataFrame) -> DataFrame:
        """Return the rows that the compacted changes upsert."""
        return compacted.filter(F.col("op") == "set").drop("op")

    def displacing(self, changes: DataFrame) -> DataFrame:
        """Return the changes that can overwrite or delete a row."""
        return changes.filter(F.col("op") == "clear") if self._only_adds else changes

    def marks(self, changes: DataFrame) -> DataFrame:
        """Return version markers for applied changes: the minimal state needed to reject stale, late-arriving calls."""
        return self.displacing(changes).select(
            *dict.fromkeys([*self.key, CALL_ID, "op"])
        )

    def newer_than(self, changes: DataFrame, markers: DataFrame) -> DataFrame:
        """Return the changes that are not superseded by a change recorded in `markers`."""
        newer_changes = changes
        if not self._only_adds:
            matching_markers = markers.join(
                changes.select(*self.key).distinct(), list(self.key), "left_semi"
            )
            high_water_marks = matching_markers.groupBy(*self.key).agg(
                F.max(CALL_ID).alias("marked_at")
            )
            is_newer = F.col("marked_at").isNull() | (
                F.col(CALL_ID) > F.col("marked_at")
            )
            newer_changes = join_skewed(
                changes, high_water_marks, self.key, "left"
            ).filter(is_newer)
        return self._since_clears(newer_changes, markers).select(*changes.columns)

    @property
    def _only_adds(self) -> bool:
        """Whether sets are append-only, because the call id makes each key unique."""
        return CALL_ID in self.key

    def _since_clears(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        if self.scope is None:
            return rows
        last_clear = F.struct(F.max(CALL_ID).alias(CALL_ID)).alias("clear")
        clears = (
            changes.filter(F.col("op") == "clear").groupBy(self.scope).agg(last_clear)
        )
        is_retained = F.col("clear").isNull() | (
            F.col(CALL_ID) >= F.col("clear")[CALL_ID]
        )
        return (
            join_skewed(rows, clears, self.scope, "left")
            .filter(is_retained)
            .select(*rows.columns)
        )
