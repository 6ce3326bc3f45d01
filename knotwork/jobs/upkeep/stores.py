"""Jobs that provision, load and clear stores."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.output import output_folder
from knotwork.jobs.settings import VECTOR_SIZE
from knotwork.operators import expiry, inferred
from knotwork.operators.embeddings import vector_rejection_reason
from knotwork.operators.expiry import CACHE_STORE_PREFIX
from knotwork.plans.frames import (
    conform_to_schema,
    empty_frame,
    run_concurrently,
    union_all,
)
from knotwork.plans.scratch import materialize
from knotwork.sources.csv_dump import deserialize_array_columns, serialize_array_columns
from knotwork.sources.database import Database
from knotwork.sources.schemas import (
    CACHE_KEY,
    EMBEDDING_KEY,
    ENDPOINT_COLUMNS,
    FLOAT,
    INSTANT,
    LONG,
    TEXT,
    TEXTS,
    VECTOR,
    columns,
)
from knotwork.sources.snapshots import Snapshot
from knotwork.stores import Tables, provision
from knotwork.stores.base import DEFAULT_RETAINED, Store
from knotwork.stores.logged import to_common_records
from knotwork.stores.provisioning import DEFAULT_PREFIX

_EXPORT_TABLE_BY_STORE = {
    "embeddings": "node_embeddings",
    "conversations": "chat_turns",
    "cache": "cache_entries",
}
_DATABASE_KEYS = {
    "embeddings": EMBEDDING_KEY,
    "inferred_edges": ("id",),
    "conversations": ("conversation_id", "turn_idx"),
    "cache": ("key",),
}
_STORE_REPORT_SCHEMA = columns(table_name=TEXT, column_names=TEXTS, row_count=LONG)
_RECORD_KEYS = _DATABASE_KEYS | {"inferred_edges": ENDPOINT_COLUMNS, "cache": CACHE_KEY}
_RECORD_SCHEMA = columns(
    store_name=TEXT,
    record_key=TEXTS,
    type=TEXT,
    role=TEXT,
    text_value=TEXT,
    score=FLOAT,
    sources=TEXTS,
    embedding=VECTOR,
    retrieved_node_ids=TEXTS,
    created_at=INSTANT,
    expires_at=INSTANT,
    generated_at=INSTANT,
)


def provision_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = DEFAULT_PREFIX,
    database: str | None = None,
    vector_size: int = VECTOR_SIZE,
    embeddings: bool = True,
    inferred_edges: bool = True,
    conversations: bool = True,
    cache: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Create the enabled stores, load their exports, and provision them again to demonstrate idempotence.

    Returns each store's columns and row count after reopening it by name. If `database` is set, the stores can also be
    queried with SQL in that database.
    """
    tables = Tables(spark, data_dir)
    root = output_folder(spark, output_dir)
    store_flags = dict(
        embeddings=embeddings,
        inferred_edges=inferred_edges,
        conversations=conversations,
        cache=cache,
    )
    stores = provision(
        spark, root, prefix=prefix, vector_size=vector_size, **store_flags
    )
    run_concurrently(
        spark,
        lambda kind: stores[prefix + kind].load(tables[_EXPORT_TABLE_BY_STORE[kind]]),
        [kind for kind in _EXPORT_TABLE_BY_STORE if store_flags[kind]],
    )
    _vacuum_stores(stores)
    return _build_store_report(
        spark,
        provision(
            spark,
            root,
            prefix=prefix,
            database=database,
            vector_size=vector_size,
            **store_flags,
        ),
    )


def stores_import_database(
    spark: SparkSession,
    url: str,
    *,
    kinds: Sequence[str] = tuple(_DATABASE_KEYS),
    prefix: str = DEFAULT_PREFIX,
    vector_size: int = VECTOR_SIZE,
    cache_name: str = "default",
    options: Mapping[str, str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Import the `<prefix><kind>` tables from the relational database at a JDBC URL into stores of the same names.

    Vectors and lists serialized as text are parsed. Cache entries without a cache name default to `cache_name`.
    """
    database = Database(spark, url, options or {})
    root = output_folder(spark, output_dir)
    stores = provision(
        spark,
        root,
        prefix=prefix,
        vector_size=vector_size,
        **dict.fromkeys(kinds, True),
    )
    for kind in kinds:
        store = stores[prefix + kind]
        df = database.read(prefix + kind, store.schema, _DATABASE_KEYS[kind])
        store.load(df.fillna({"cache_name": cache_name}) if kind == "cache" else df)
    _vacuum_stores(stores)
    return _build_store_report(spark, stores)


def stores_clear(
    spark: SparkSession,
    data_dir: str,
    *,
    clear: Sequence[str] = ("embeddings", "inferred_edges", "cache:llm"),
    retain: int = 1,
    vector_size: int = VECTOR_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Restore the stores from their exports, then clear only those listed in `clear`.

    Valid names are `embeddings`, `inferred_edges` and `cache:<name>`. Returns the row counts before and after clearing.
    Only the latest `retain` versions of each store remain readable; older versions are vacuumed.
    """
    tables = Tables(spark, data_dir)
    exports = {
        "embeddings": tables["node_embeddings"],
        "inferred_edges": inferred.current_list(tables["inferred_edge_runs"]),
        "cache": tables["cache_entries"],
    }
    *non_cache_stores, _ = exports
    cache_names = [
        name.removeprefix(CACHE_STORE_PREFIX)
        for name in clear
        if name.startswith(CACHE_STORE_PREFIX)
    ]
    if unknown := [
        name
        for name in clear
        if name not in non_cache_stores and not name.startswith(CACHE_STORE_PREFIX)
    ]:
        raise ValueError(f"No such store: {', '.join(unknown)}")

    root = output_folder(spark, output_dir)
    stores = provision(
        spark, root, prefix="", vector_size=vector_size, **dict.fromkeys(exports, True)
    )
    run_concurrently(spark, lambda name: stores[name].restore(exports[name]), exports)

    def count_rows(count_column: str) -> DataFrame:
        cache_counts = (
            stores["cache"]
            .read()
            .groupBy(F.concat(F.lit(CACHE_STORE_PREFIX), "cache_name"))
            .count()
        )
        store_counts = [
            stores[name].read().agg(F.lit(name), F.count("*"))
            for name in non_cache_stores
        ]
        return union_all(
            df.toDF("store_name", count_column) for df in (*store_counts, cache_counts)
        )

    counts_before = materialize(count_rows("rows_before"))
    for name in set(clear) & set(non_cache_stores):
        stores[name].clear()
    if cache_names:
        stores["cache"].clear_caches(*cache_names)
    _vacuum_stores(stores, retain)
    return counts_before.join(count_rows("rows_after"), "store_name", "left").fillna(
        {"rows_after": 0}
    )


def stores_dump_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = DEFAULT_PREFIX,
    vector_size: int = VECTOR_SIZE,
    embeddings: bool = True,
    inferred_edges: bool = True,
    conversations: bool = True,
    cache: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Dump the enabled stores as CSV for a relational database, then restore them from that dump.

    The dump replaces any previous one under `dump`. Each store's dump directory is logged, and its name ends in
    `-<prefix><kind>`. Records with an invalid vector are quarantined in `refused_<prefix><kind>`. Returns all records
    in the restored stores.
    """
    tables = Tables(spark, data_dir)
    root = output_folder(spark, output_dir)
    store_flags = dict(
        embeddings=embeddings,
        inferred_edges=inferred_edges,
        conversations=conversations,
        cache=cache,
    )
    stores = provision(
        spark, root, prefix=prefix, vector_size=vector_size, **store_flags
    )
    kinds = [kind for kind, enabled in store_flags.items() if enabled]
    dump_tables = {}
    rejected_tables = {}
    for kind in kinds:
        is_exported = kind in _EXPORT_TABLE_BY_STORE
        df = (
            tables[_EXPORT_TABLE_BY_STORE[kind]]
            if is_exported
            else inferred.current_list(tables["inferred_edge_runs"])
        )
        if "embedding" in df.columns:
            reason = vector_rejection_reason(F.col("embedding"), vector_size)
            rejected_tables[f"refused_{prefix}{kind}"] = df.withColumn(
                "reason", reason
            ).filter(reason.isNotNull())
            df = df.filter(reason.isNull())
        dump_tables[prefix + kind] = serialize_array_columns(df)
    target = Snapshot.latest(spark, f"{root}/dump")
    target.publish({**target.stage_all(dump_tables, "csv"), **rejected_tables}).retain()

    dump = Snapshot.latest(spark, target.root)
    for name in dump_tables:
        logging.getLogger(__name__).info(
            "%s is dumped in %s/%s", name, dump.root, *dump.folders(name)
        )
    run_concurrently(
        spark,
        lambda name: stores[name].restore(
            deserialize_array_columns(dump[name], stores[name].schema)
        ),
        stores,
    )
    _vacuum_stores(stores)
    return union_all(
        [
            empty_frame(spark, _RECORD_SCHEMA),
            *[_to_records(kind, stores[prefix + kind].read()) for kind in kinds],
        ]
    )


def expiry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast, hour by hour, how many rows and bytes a purge could reclaim from each store."""
    tables = Tables(spark, data_dir)
    return expiry.forecast_expirations(tables["chat_turns"], tables["cache_entries"])


def _to_records(kind: str, df: DataFrame) -> DataFrame:
    return conform_to_schema(
        to_common_records(kind, df, _RECORD_KEYS[kind]), _RECORD_SCHEMA
    )


def _vacuum_stores(stores: Mapping[str, Store], retain: int = DEFAULT_RETAINED) -> None:
    for store in stores.values():
        store.reclaim(retain)


def _build_store_report(spark: SparkSession, stores: Mapping[str, Store]) -> DataFrame:
    summaries = [empty_frame(spark, _STORE_REPORT_SCHEMA)]
    for name, store in stores.items():
        df = store.read()
        summaries.append(
            df.agg(F.lit(name), F.lit(sorted(df.columns)), F.count("*")).toDF(
                *_STORE_REPORT_SCHEMA.names
            )
        )
    return union_all(summaries)
