"""Tables maintained incrementally from call logs, with exact results despite late or duplicate calls."""

from knotwork.streaming.cache import CacheRefills
from knotwork.streaming.chat import ChatSessions, CitationCounts, RecentTurns
from knotwork.streaming.embeddings import SearchAlerts
from knotwork.streaming.feed import StoreFeed

__all__ = [
    "CacheRefills",
    "ChatSessions",
    "CitationCounts",
    "RecentTurns",
    "SearchAlerts",
    "StoreFeed",
]
