"""Default job settings for the example deployment, which can be overridden with keyword arguments.

The store classes and the CLI do not use these defaults. They use the current time, expire nothing unless a TTL is
given, and expect vectors with `DEFAULT_VECTOR_SIZE` dimensions.
"""

from datetime import UTC, datetime, timedelta
from types import MappingProxyType

from knotwork.operators.embeddings import EmbeddingModel

# The graph and the stores are exported at midnight, and the call logs cover the next 24 hours.
EXPORTED_AT = datetime(2026, 3, 1, tzinfo=UTC)
MIDDAY = EXPORTED_AT + timedelta(hours=12)
LOGS_END_AT = EXPORTED_AT + timedelta(days=1)
NEXT_MORNING = LOGS_END_AT + timedelta(hours=6)

VECTOR_SIZE = 64
CURRENT_MODEL = EmbeddingModel("velt-base", "2", VECTOR_SIZE)
PREVIOUS_MODEL = EmbeddingModel("velt-base", "1", VECTOR_SIZE)
STRUCTURE_MODEL = EmbeddingModel("graph-structure", "1", VECTOR_SIZE)

TURN_TTL_SECONDS = 86_400
CACHE_TTL_SECONDS = MappingProxyType({"llm": 300})
