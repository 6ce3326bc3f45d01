"""Joins and per-key rankings that tolerate hot keys."""

from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.plans.scratch import materialize, materialize_with_metric

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_PUSHED_VALUES = 256
_FIELD_BYTES, _NUMBER_BYTES = 16, 8
_RANKING_SALTS = 64


def join_skewed(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, tolerating arbitrary key skew in `rows`.

    Adaptive query execution splits a skewed join partition only if the join's shuffles are not shared with an
    adjacent aggregate, window or join on the same key. Adding the key's hash as an extra join key prevents that
    sharing without changing the result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    schema = rows.schema.toNullable()
    key_hash = F.hash(*[F.col(key).try_cast(schema[key].dataType) for key in keys])
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, other))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def where_in(rows: DataFrame, values: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of `columns` match a value in the single-column DataFrame `values`."""
    column_order = rows.columns
    for column in columns:
        rows = join_skewed(rows, values.toDF(column), column, "left_semi")
    return rows.select(*column_order)


def where_not_in(rows: DataFrame, values: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where none of `columns` matches a value in the single-column DataFrame `values`."""
    column_order = rows.columns
    for column in columns:
        rows = join_skewed(rows, values.toDF(column), column, "left_anti")
    return rows.select(*column_order)


def look_up(keys: DataFrame, table: DataFrame) -> DataFrame:
    """Left-join the distinct rows of `keys` to `table`, which must have at most one row per key.

    A left join cannot broadcast its left side, so on its own it would shuffle the whole table for a handful of keys.
    The table is therefore first reduced to matching rows by a semi-join in which Spark knows the keys' actual size.
    """
    keys = materialize(keys.distinct())
    return keys.join(
        prefilter_by_keys(table, keys).join(keys, keys.columns, "left_semi"),
        keys.columns,
        "left",
    )


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows in `table` that match one of the distinct `keys`.

    For small key sets, string values are pushed down to the scan to skip row groups by min/max stats and Bloom filters.
    """
    key_rows = keys.take(MAX_PUSHED_VALUES + 1)
    if len(key_rows) <= MAX_PUSHED_VALUES:
        for name in (name for name, dtype in keys.dtypes if dtype == "string"):
            table = table.filter(is_one_of(name, {key[name] for key in key_rows}))
    return table


def is_one_of(column: str, values: Collection[str | None]) -> Column:
    """Build an IN predicate over string values. `isin` would make one JVM call per value."""
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in values if value is not None
    )
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of a row of scalars and arrays. `is_broadcastable` checks the sum over all rows."""
    string_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "array<string>")
    ]
    array_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith("array") and name not in string_cols
    ]
    size = F.octet_length(
        F.concat_ws(" " * _FIELD_BYTES, *string_cols)
    ) + _FIELD_BYTES * len(rows.columns)
    return sum(
        (_NUMBER_BYTES * F.greatest(F.size(name), F.lit(0)) for name in array_cols),
        size,
    )


def is_broadcastable(size_bytes: int | None) -> bool:
    """Return whether the size is known and within the broadcast threshold."""
    return size_bytes is not None and size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if the measured size is within the threshold; otherwise a join shuffles the rows."""
    return F.broadcast(rows) if is_broadcastable(size_bytes) else rows


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join so that neither side is broadcast.

    Spark estimates a scan by its compressed size and keeps that estimate when a generator multiplies the rows. It can
    therefore mistake many millions of numeric rows for a small table and build their hash table on the driver.
    """
    return rows.hint("merge")


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the estimated size in bytes for `broadcast_if_small`."""
    materialized, size_bytes = materialize_with_metric(
        rows, F.sum(estimate_row_bytes(rows))
    )
    return materialized, size_bytes or 0


def materialize_and_broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and measure a join input that is likely to be small, and add a broadcast hint if it is.

    Otherwise Spark only learns the size of a computed input after it has started shuffling the large side too.
    """
    return broadcast_if_small(*materialize_with_size(rows))


def apply_in_tiles(
    rows: DataFrame,
    shared: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each key's distinct `rows` in tiles of about `rows_per_tile`, replicating its few `shared` rows."""
    tile_counts = materialize_and_broadcast_if_small(
        rows.groupBy(*keys).agg(F.ceil(F.count("*") / rows_per_tile).alias("_tile"))
    )
    tiled = join_skewed(rows, tile_counts, keys).withColumn(
        "_tile", F.pmod(F.xxhash64(*rows.columns), F.col("_tile"))
    )
    replicated = join_skewed(shared, tile_counts, keys).withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), F.col("_tile") - 1))
    )
    # Both sides derive from `tile_counts`; re-alias their columns to avoid ambiguous references.
    tiled, replicated = (
        side.select(*[F.col(name).alias(name) for name in side.columns])
        for side in (tiled, replicated)
    )
    tiles = tiled.groupBy(*keys, "_tile").cogroup(replicated.groupBy(*keys, "_tile"))
    return tiles.applyInArrow(
        lambda tile, shared_rows: func(tile.drop_columns("_tile"), shared_rows), schema
    )


def collect_pushdown_values(values: DataFrame) -> list | None:
    """Collect the distinct values of a single-column DataFrame, or return None if there are too many to push down."""
    distinct_values = [
        value for (value,) in values.distinct().take(MAX_PUSHED_VALUES + 1)
    ]
    return distinct_values if len(distinct_values) <= MAX_PUSHED_VALUES else None


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 in `rank_col`. `order` must have no ties.

    For small limits Spark applies the limit map-side, before the shuffle. Larger limits are first applied within
    salted subgroups. Either way, no single task receives all rows of a hot key.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows, *keys, F.pmod(F.xxhash64(*rows.columns), F.lit(_RANKING_SALTS))
        )
    return limit_per_group(rows, *keys)


def first_per_key(rows: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")
