"""Streaming targets derived from embedding writes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators import embeddings
from knotwork.operators.retrieval import prepare_queries
from knotwork.operators.similarity import NO_LIMIT, CosineSearch
from knotwork.sources.schemas import DEFAULT_VECTOR_SIZE
from knotwork.sources.snapshots import Snapshot
from knotwork.streaming.target import (
    Compactor,
    StreamTarget,
    make_log_compactor,
    filter_unlogged_rows,
)


class SearchAlerts(StreamTarget):
    """Emits one alert for each pair of saved search and valid write with cosine similarity of at least `min_score`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        searches: DataFrame,
        min_score: float,
        vector_size: int = DEFAULT_VECTOR_SIZE,
    ):
        super().__init__(spark, path)
        self.queries = prepare_queries(searches, vector_size, NO_LIMIT)
        self.search = CosineSearch(
            vector_size, ("write_id", "node_id"), embeddings.MODEL_KEY, min_score
        )

    def read(self) -> DataFrame:
        return self.table("alerts").select("request_id", "write_id", "node_id", "score")

    def _folds(self) -> Mapping[str, Compactor]:
        return {"alerts": make_log_compactor("write_id")}

    def _changes(self, batch: DataFrame, before: Snapshot) -> Mapping[str, DataFrame]:
        vector_size = self.search.vector_size
        valid_writes = embeddings.get_valid_writes(
            embeddings.validate_writes(batch, vector_size)
        )
        new_writes = filter_unlogged_rows(
            before,
            "alerts",
            embeddings.filter_usable_embeddings(valid_writes, vector_size).distinct(),
            "write_id",
        )
        return {"alerts": self.search.above_min_score(self.queries, new_writes)}
