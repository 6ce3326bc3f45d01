"""Read tables with explicit schemas from a folder of Parquet exports or a session catalog database."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.plans.frames import conform_to_schema
from knotwork.sources import schemas
from knotwork.sources.catalog import quoted
from knotwork.sources.files import Folder
from knotwork.sources.schemas import GRAPH_NAMES, GRAPH_SCHEMAS, Graph, GraphNames

CATALOG_SCHEME = "catalog:"
SCHEMAS = {
    **dict(zip(GRAPH_NAMES, GRAPH_SCHEMAS)),
    "node_embeddings": schemas.EMBEDDINGS,
    "embedding_writes": schemas.EMBEDDING_WRITES,
    "inferred_edge_runs": schemas.INFERRED_EDGE_RUNS,
    "chat_turns": schemas.CHAT_TURNS,
    "chat_calls": schemas.CHAT_CALLS,
    "cache_entries": schemas.CACHE_ENTRIES,
    "cache_calls": schemas.CACHE_CALLS,
    "read_requests": schemas.READ_REQUESTS,
}


@dataclass(frozen=True)
class Exports:
    """Reader for the tables under `folder`, each stored as a file or folder named `<table>.parquet`.

    Pass `catalog:<database>` instead of a folder to read the tables and views of that database.
    """

    spark: SparkSession
    folder: str

    @property
    def is_catalog(self) -> bool:
        """Whether the tables are read from the catalog rather than from files."""
        return str(self.folder).startswith(CATALOG_SCHEME)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table, SCHEMAS[table])

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        if self.is_catalog:
            return self.spark.catalog.tableExists(self._sql_name(table))
        return Folder(self.spark, self.folder).has(f"{table}.parquet")

    def graph(self, names: GraphNames = GRAPH_NAMES) -> Graph:
        """Read the four graph tables."""
        return Graph(*map(self._read, names, GRAPH_SCHEMAS))

    def requests(self, kind: str) -> DataFrame:
        """Return the read requests of one kind: neighbors, path, search, filter, vector or hybrid."""
        return self["read_requests"].filter(F.col("kind") == kind)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a call log as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self.is_catalog:
            return conform_to_schema(
                reader.table(self._sql_name(table)), SCHEMAS[table]
            )
        # A plain path would have to be a folder; a glob may match a single file too.
        return reader.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{{{table}.parquet}}"
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        if self.is_catalog:
            return conform_to_schema(self.spark.table(self._sql_name(table)), schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    def _sql_name(self, table: str) -> str:
        return f"{self.folder.removeprefix(CATALOG_SCHEME)}.{quoted(table)}"
