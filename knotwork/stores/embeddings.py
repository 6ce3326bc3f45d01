"""Node embeddings, keyed by node, model, version and the hash of the embedded text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.operators import embeddings, retrieval
from knotwork.operators.changes import CALL_ID, ChangeRules
from knotwork.operators.embeddings import EmbeddingModel
from knotwork.plans.frames import conform_to_schema, union_all
from knotwork.sources.schemas import EMBEDDING_KEY, EMBEDDING_WRITES, EMBEDDINGS, Graph
from knotwork.sources.snapshots import Snapshot
from knotwork.stores.base import VectorStore
from knotwork.stores.layout import PartitionLayout
from knotwork.stores.live import LiveStore

PRUNED_KEYS = "pruned_keys"
_TEXT_KEY = ("node_id", "embedding_hash")


class EmbeddingStore(VectorStore, LiveStore):
    """An embedding store. Changing the model or text yields a new key, so stale vectors are bypassed, not deleted.

    Rows are partitioned by model and version and bucketed by the remaining key columns, so a search for one model
    skips other models' files, and writing one key rewrites a single partition.
    """

    kind = "embeddings"
    schema = EMBEDDINGS
    rules = ChangeRules(EMBEDDING_KEY)
    # Hash the model name and version so the partition value is always a valid directory name.
    layout = PartitionLayout(
        f"hex(xxhash64({', '.join(embeddings.MODEL_KEY)}))",
        hashed=_TEXT_KEY,
        order=_TEXT_KEY,
    )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the stored vector, if any, for each distinct key."""
        return embeddings.lookup(
            self._read_near(keys.dropna(subset=EMBEDDING_KEY)), keys
        )

    def similar(self, requests: DataFrame) -> DataFrame:
        """Return the `top_k` most similar rows per request, filtered by its `model` and `model_version` if set."""
        return retrieval.similar(self.read(), requests, self.vector_size)

    def search(
        self, requests: DataFrame, top_k: int = retrieval.DEFAULT_TOP_K
    ) -> DataFrame:
        """Return the `top_k` most similar rows per request, across all models."""
        return retrieval.search_all(self.read(), requests, self.vector_size, top_k)

    def upsert(
        self, writes: DataFrame, *, start_from: DataFrame | None = None
    ) -> DataFrame:
        """Upsert as in `apply_calls`, using the highest `write_id` per key, and return all rows with an `outcome`.

        `embedding` may be an array or a serialized vector. Rows that none of these writes affected count as kept.
        """
        before, staged_changes = self._deliver(writes, start_from)
        self.settle()
        return embeddings.with_upsert_outcomes(
            self.read(),
            self._stored_rows(before, start_from),
            before.read(staged_changes),
        )

    def replace_model(self, model: EmbeddingModel, vectors: DataFrame) -> None:
        """Overwrite all rows of one model version with `vectors`, leaving other models unchanged."""
        if model.vector_size != self.vector_size:
            raise ValueError(
                f"The store holds vectors of size {self.vector_size}, not {model.vector_size}"
            )
        model_vectors = vectors.withColumns(
            dict(zip(embeddings.MODEL_KEY, (F.lit(model.name), F.lit(model.version))))
        )
        self._remove_where(
            model.made_row(), added=[conform_to_schema(model_vectors, self.schema)]
        )

    def prune(
        self,
        graph: Graph,
        *,
        start_from: DataFrame | None = None,
        version_no: int | None = None,
    ) -> DataFrame:
        """Delete embeddings of unknown nodes or outdated text, and record their keys in `PRUNED_KEYS`.

        Returns the remaining rows and the deleted keys, each with its `outcome`.
        """
        key_columns = list(EMBEDDING_KEY)

        def delete_stale_rows(before: Snapshot) -> Snapshot:
            outcomes = embeddings.with_prune_outcomes(
                graph, self._stored_rows(before, start_from).select(*key_columns)
            )
            audit_tables = {
                PRUNED_KEYS: before.stage(outcomes.filter(F.col("outcome") != "kept"))
            }
            pruned_keys = before.read(audit_tables[PRUNED_KEYS])
            affected_folders = self._folders_with(before, pruned_keys)
            options = dict(start_from=start_from, version_no=version_no)
            return self._rewrite(
                before,
                affected_folders,
                lambda df: df.join(pruned_keys, key_columns, "anti"),
                tables=audit_tables,
                **options,
            )

        after = self._change(delete_stale_rows)
        return union_all(
            [
                self._rows_of(after).drop(CALL_ID).withColumn("outcome", F.lit("kept")),
                after[PRUNED_KEYS],
            ]
        )

    def _writing_calls(self, call_log: DataFrame) -> DataFrame:
        input_fields = [
            call_log.schema[field.name] if field.name == "embedding" else field
            for field in EMBEDDING_WRITES
        ]
        return conform_to_schema(call_log, StructType(input_fields)).withColumn(
            CALL_ID, F.col("write_id")
        )

    def _changes_of(self, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
        validated_df = embeddings.validate_writes(calls, self.vector_size)
        changes = (
            embeddings.get_valid_writes(validated_df)
            .withColumnRenamed("write_id", CALL_ID)
            .withColumn("op", F.lit("set"))
        )
        return changes, embeddings.get_rejected_writes(validated_df)
