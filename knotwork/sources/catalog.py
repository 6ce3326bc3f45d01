"""Spark session catalog helpers: bucketed tables, and views that expose a store to SQL."""

import re
import uuid
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from knotwork.sources.files import Folder

_OWNER_PROPERTY = "knotwork.store"


def quoted(identifier: str) -> str:
    """Quote and escape a string as a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


class Buckets(NamedTuple):
    """Bucketing spec for a Parquet folder: `count` buckets of one file each, bucketed and sorted by `column`.

    Spark only reads bucketing metadata from a catalog, so the folder is temporarily registered as an external table
    while it is written or opened. Dropping the table keeps its files, and reopening them needs no metastore.
    """

    column: str
    count: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new folder as bucketed Parquet."""
        spark, name = df.sparkSession, _temp_table_name()
        writer = (
            df.repartition(self.count, self.column)
            .write.bucketBy(self.count, self.column)
            .sortBy(self.column)
        )
        writer.saveAsTable(
            name, "parquet", path=Folder(spark, path).full_path, compression="zstd"
        )
        spark.sql(f"DROP TABLE {name}")

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder as a bucketed table, enabling bucket pruning and shuffle-free joins on the bucket column."""
        name = _temp_table_name()
        column = quoted(self.column)
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({column}) SORTED BY ({column}) INTO {self.count} BUCKETS"
            f" LOCATION {_sql_string_literal(Folder(spark, path).full_path)}"
        )
        try:
            return spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")


class View(NamedTuple):
    """A view owned by one store. It is visible to all sessions that share a catalog and is updated atomically."""

    database: str
    name: str

    @classmethod
    def named(cls, spark: SparkSession, name: str, database: str | None = None) -> Self:
        """Return a validated reference to view `name` in `database`, defaulting to the session's current database."""
        view = cls(database or spark.catalog.currentDatabase(), name)
        if not all(re.fullmatch(r"\w+", part, re.ASCII) for part in view):
            raise ValueError(
                f"{'.'.join(view)!r} is no SQL name: use letters, digits and underscores"
            )
        return view

    def __str__(self) -> str:
        return ".".join(map(quoted, self))

    def claim(self, spark: SparkSession, owner: str, query: str) -> None:
        """Create the view or take ownership from another store. Raise if an existing table or view has no store owner."""
        self._create(spark, owner, query)
        if (current_owner := self._owner(spark)) is None:
            raise ValueError(f"{self} exists already, and does not belong to a store")
        if current_owner != owner:
            spark.sql(
                f"ALTER VIEW {self} SET TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_sql_string_literal(owner)})"
            )

    def repoint(self, spark: SparkSession, owner: str, query: str) -> None:
        """Redefine the view as `query` unless its owner has changed. Uses ALTER because replacing it is not atomic."""
        if not self._create(spark, owner, query) and self._owner(spark) == owner:
            spark.sql(f"ALTER VIEW {self} AS {query}")

    def _create(self, spark: SparkSession, owner: str, query: str) -> bool:
        if is_missing := not spark.catalog.tableExists(str(self)):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")
            spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self} TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_sql_string_literal(owner)}) AS {query}"
            )
        return is_missing

    def _owner(self, spark: SparkSession) -> str | None:
        return dict(spark.sql(f"SHOW TBLPROPERTIES {self}").collect()).get(
            _OWNER_PROPERTY
        )


def _temp_table_name() -> str:
    return f"knotwork_buckets_{uuid.uuid4().hex}"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
