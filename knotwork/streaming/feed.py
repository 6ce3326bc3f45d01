"""Streaming ingestion of calls into the same store that batch jobs and readers use."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.sources.snapshots import Reclaimed
from knotwork.stores.live import APPLIED_CALLS, LiveStore
from knotwork.streaming.target import StreamSink


class StoreFeed(StreamSink):
    """A streaming sink that keeps a conversation, cache or embedding `store` up to date."""

    def __init__(self, store: LiveStore):
        super().__init__(store.spark, store.path)
        self.store = store

    def apply(self, batch: DataFrame) -> None:
        self.store.take_in(batch)

    def read(self) -> DataFrame:
        return self.store.read()

    def compact(self) -> Reclaimed:
        self.store.compact()
        return self.store.reclaim()

    def run_in_stages(
        self,
        calls: DataFrame,
        cutoffs: Sequence[datetime],
        run_maintenance: Callable[[int], object],
    ) -> None:
        """Stream the calls before each cutoff, then the remainder, running batch maintenance after each stage.

        `run_maintenance` receives the 1-based stage number and must publish it as the `version_no`. On restart,
        published stages are skipped and the interrupted stage resumes.
        """
        stage = sum(
            ((F.col("called_at") >= cutoff).cast("int") for cutoff in cutoffs), F.lit(1)
        )
        for stage_no in range(
            max(self.store.version_numbers(), default=0) + 1, len(cutoffs) + 2
        ):
            self.catch_up(
                calls.filter(stage == stage_no), progress=f"progress-{stage_no}"
            )
            run_maintenance(stage_no)

    def _has_begun(self) -> bool:
        return APPLIED_CALLS in self._snapshot().tables
