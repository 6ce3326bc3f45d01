"""Catalog views that expose a store to SQL.

Each view is registered in the session catalog and recorded in the store's settings. Writers refresh the views when they
publish, so all sessions that share the writer's catalog see each new version atomically, without re-registering.
"""

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from knotwork.sources.catalog import View
from knotwork.sources.files import Folder
from knotwork.sources.snapshots import Snapshot, retry_on_conflict


@dataclass(frozen=True)
class StoreViews:
    """Manages the views of the store at `path`. `sql_of` returns the query for one of a snapshot's tables."""

    spark: SparkSession
    path: str
    sql_of: Callable[[Snapshot, str], str] = Snapshot.sql

    def claim(self, before: Snapshot, table_by_view: Mapping[View, str]) -> None:
        """Take ownership of the views for the given tables, and record any new ones in the store's settings."""
        for view, table in table_by_view.items():
            view.claim(self.spark, self._owner(), self.sql_of(before, table))
        registered_views = before.settings.get("views", [])
        if new_views := [
            [*view, table]
            for view, table in table_by_view.items()
            if [*view, table] not in registered_views
        ]:
            before.publish({}, views=registered_views + new_views)

    def repoint(self) -> None:
        """Point the views at the latest version.

        A slower concurrent writer may update the views last, so each writer rechecks the version afterwards.
        """

        def refresh_views(snapshot: Snapshot) -> bool:
            for *view, table in (views := snapshot.settings.get("views", [])):
                View(*view).repoint(
                    self.spark, self._owner(), self.sql_of(snapshot, table)
                )
            return not views or self._latest().version == snapshot.version

        while not retry_on_conflict(self._latest, refresh_views):
            pass

    def _latest(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.path)

    def _owner(self) -> str:
        # Hash the path because Spark redacts properties that look like secrets, which a path might.
        return hashlib.sha256(Folder(self.spark, self.path).uri.encode()).hexdigest()
