"""Provisioning of an application's stores under a common root folder and name prefix."""

from pyspark.sql import SparkSession

from knotwork.sources.files import Folder
from knotwork.sources.schemas import DEFAULT_VECTOR_SIZE
from knotwork.sources.snapshots import Snapshot
from knotwork.stores.base import Store
from knotwork.stores.cache import CacheStore
from knotwork.stores.conversations import ConversationStore
from knotwork.stores.embeddings import EmbeddingStore
from knotwork.stores.inferred_edges import InferredEdgeStore

DEFAULT_PREFIX = "kg_"
_STORE_CLASS_BY_KIND = {
    store.kind: store
    for store in (EmbeddingStore, InferredEdgeStore, ConversationStore, CacheStore)
}


def provision(
    spark: SparkSession,
    root: str,
    *,
    prefix: str = DEFAULT_PREFIX,
    database: str | None = None,
    vector_size: int = DEFAULT_VECTOR_SIZE,
    embeddings: bool = False,
    inferred_edges: bool = False,
    conversations: bool = False,
    cache: bool = False,
) -> dict[str, Store]:
    """Create any enabled stores that do not exist yet, and return all enabled stores by name.

    Each store is located at `<root>/<name>`. Existing stores keep their rows, columns and vector size. If `database`
    is given, each store is registered there as a view under its name.
    """
    store_specs = {
        "embeddings": (
            embeddings,
            lambda path: EmbeddingStore(spark, path, vector_size),
        ),
        "inferred_edges": (
            inferred_edges,
            lambda path: InferredEdgeStore(spark, path, vector_size),
        ),
        "conversations": (conversations, lambda path: ConversationStore(spark, path)),
        "cache": (cache, lambda path: CacheStore(spark, path)),
    }
    factories = {
        prefix + kind: factory
        for kind, (is_enabled, factory) in store_specs.items()
        if is_enabled
    }
    stores = {
        name: factory(f"{root}/{name}").create() for name, factory in factories.items()
    }
    return (
        {name: store.register(name, database) for name, store in stores.items()}
        if database
        else stores
    )


def discover_stores(spark: SparkSession, root: str) -> dict[str, Store]:
    """Return the stores in the subfolders of `root` by name, opened without TTLs for reading and maintenance."""
    names = Folder(spark, root).subfolders()
    kinds = {
        name: Snapshot.latest(spark, f"{root}/{name}").settings.get("kind")
        for name in names
    }
    return {
        name: _STORE_CLASS_BY_KIND[kind](spark, f"{root}/{name}")
        for name, kind in kinds.items()
        if kind in _STORE_CLASS_BY_KIND
    }


def register_stores(
    spark: SparkSession, root: str, database: str | None = None
) -> dict[str, Store]:
    """Register each store under `root` as a view named after its folder. New sessions without a metastore need this."""
    return {
        name: store.register(name, database)
        for name, store in discover_stores(spark, root).items()
    }
