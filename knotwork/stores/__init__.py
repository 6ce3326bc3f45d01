"""Persistent tables with database-style batch reads and writes. Every write is atomic."""

from knotwork.stores.cache import CacheStore
from knotwork.stores.conversations import ConversationStore
from knotwork.stores.embeddings import EmbeddingStore
from knotwork.stores.graph import GraphStore
from knotwork.stores.logged import LoggedStores
from knotwork.stores.provisioning import provision, register_stores
from knotwork.stores.tables import Tables
from knotwork.stores.vector_index import VectorIndex

__all__ = [
    "CacheStore",
    "ConversationStore",
    "EmbeddingStore",
    "GraphStore",
    "LoggedStores",
    "Tables",
    "VectorIndex",
    "provision",
    "register_stores",
]
