"""An IVF index for approximate cosine search: vectors are assigned to the nearest centroid and stored in cell order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.vectors import SCORE_DIGITS
from knotwork.learning.matrices import frame_to_matrix, matrix_to_frame
from knotwork.operators import vector_cells
from knotwork.operators.embeddings import MODEL_KEY, filter_usable_embeddings
from knotwork.operators.retrieval import prepare_queries
from knotwork.operators.similarity import CosineSearch
from knotwork.plans.scratch import materialize
from knotwork.sources.schemas import EMBEDDING_KEY
from knotwork.sources.snapshots import Snapshot, Table

DEFAULT_RECALL = 0.98
# Above this many changed keys, filtering them out on each search costs more than rewriting the entries once.
MAX_CHANGED_KEYS = 100_000


class VectorIndex:
    """A vector index stored at `path`. A search scans only the cells that its queries probe; scores are always exact.

    Its tables are `regions` and `centers` (the centroids), `entries` (the base vectors), `changed` (keys whose base
    entries are stale), `recent` (their replacement entries) and per-cell `statistics`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        """Return whether an index has been built at this path."""
        return "centers" in Snapshot.latest(self.spark, self.path).tables

    def build(self, embeddings: DataFrame, vector_size: int) -> None:
        """Train centroids on the usable rows of `embeddings` and index them all, replacing any existing index."""
        vectors = filter_usable_embeddings(embeddings, vector_size)
        cells = vector_cells.train_cells(vectors, vector_size)
        before = Snapshot.latest(self.spark, self.path)
        tables = self._as_base(before, vector_cells.assign_cells(vectors, cells))
        regions = matrix_to_frame(self.spark, cells.regions)
        self._publish(before, {**tables, "regions": regions, "centers": cells.centers})

    def refresh(self, records: DataFrame) -> None:
        """Upsert the vectors of `records`, which must have unique keys, without retraining the centroids.

        A record with an unusable vector removes its key from the index. This operation is idempotent.
        """
        before = Snapshot.latest(self.spark, self.path)
        cells = vector_cells.Cells(
            frame_to_matrix(before["regions"]), before["centers"]
        )
        records = materialize(records)
        new_entries = vector_cells.assign_cells(
            filter_usable_embeddings(records, cells.regions.shape[1]), cells
        )
        recent_entries = (
            before["recent"]
            .join(records, list(EMBEDDING_KEY), "left_anti")
            .unionByName(new_entries)
        )
        changed_keys = (
            before["changed"].union(records.select(*EMBEDDING_KEY)).distinct()
        )
        tables = {
            **before.tables,
            **before.stage_all(
                {"recent": _cluster_by_cell(recent_entries), "changed": changed_keys}
            ),
        }
        if before.read(tables["changed"]).count() > MAX_CHANGED_KEYS:
            tables = self._as_base(before, _current_entries(before, tables))
        self._publish(before, tables)

    def search(
        self,
        requests: DataFrame,
        *,
        recall: float = DEFAULT_RECALL,
        digits: int | None = SCORE_DIGITS,
    ) -> DataFrame:
        """Return each request's approximate `top_k` at the target `recall`, within its model and version if set."""
        snapshot = Snapshot.latest(self.spark, self.path)
        vector_size = len(snapshot["regions"].first()["numbers"])
        prepared_queries = prepare_queries(requests, vector_size).select(
            "request_id", "query_vector", "top_k", *MODEL_KEY
        )
        queries = materialize(
            vector_cells.choose_cells(
                prepared_queries, snapshot["statistics"], snapshot["centers"], recall
            )
        )
        # A literal IN list, bounded by the number of cells, lets the scan skip the other cells' row groups.
        probed_cells = (
            queries.select(F.explode("cells").alias("cell"))
            .agg(F.collect_set("cell"))
            .first()[0]
        )
        entries = _current_entries(snapshot, snapshot.tables).filter(
            f"cell IN ({', '.join(map(str, probed_cells)) or 'NULL'})"
        )
        return CosineSearch(
            vector_size, EMBEDDING_KEY, scope=MODEL_KEY, digits=digits
        ).top_k(queries, entries)

    @staticmethod
    def _as_base(before: Snapshot, entries: DataFrame) -> dict[str, Table]:
        return {
            "entries": before.stage(_cluster_by_cell(entries)),
            "recent": Table(entries.schema),
            "changed": Table(entries.select(*EMBEDDING_KEY).schema),
        }

    @staticmethod
    def _publish(before: Snapshot, tables: dict[str, Table | DataFrame]) -> None:
        before.supersede(
            {
                **tables,
                "statistics": vector_cells.compute_cell_statistics(
                    _current_entries(before, tables)
                ),
            }
        )


def _current_entries(snapshot: Snapshot, tables: dict[str, Table]) -> DataFrame:
    entries, changed_keys, recent_entries = (
        snapshot.read(tables[name]) for name in ("entries", "changed", "recent")
    )
    return entries.join(changed_keys, list(EMBEDDING_KEY), "left_anti").unionByName(
        recent_entries
    )


def _cluster_by_cell(entries: DataFrame) -> DataFrame:
    """Cluster entries by cell. Rebalancing keeps each cell in one partition unless it is too large for one task."""
    return entries.hint("rebalance", "cell").sortWithinPartitions("cell")
