"""Jobs that apply batches of call logs to persistent stores and compact those stores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs.output import output_folder
from knotwork.jobs.settings import CACHE_TTL_SECONDS, TURN_TTL_SECONDS, VECTOR_SIZE
from knotwork.sources.exports import Exports
from knotwork.sources.schemas import LONG, TEXT, TEXTS, columns
from knotwork.stores import LoggedStores
from knotwork.stores.base import DEFAULT_RETAINED, Store
from knotwork.stores.live import LiveStore
from knotwork.stores.logged import EXPORT_NAME_BY_LOG
from knotwork.stores.provisioning import DEFAULT_PREFIX, discover_stores

_COMPACTION_REPORT_SCHEMA = columns(
    store_name=TEXT,
    folders_before=LONG,
    folders_after=LONG,
    bytes_before=LONG,
    bytes_after=LONG,
    left_over=TEXTS,
)


def stores_apply_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = DEFAULT_PREFIX,
    vector_size: int = VECTOR_SIZE,
    ttl_seconds: int | None = TURN_TTL_SECONDS,
    default_ttls: Mapping[str, int] = CACHE_TTL_SECONDS,
    retain: int = DEFAULT_RETAINED,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply each call logged in `data_dir` to the stores exactly once, even if it arrives late or is redelivered.

    Stores missing from `output_dir` are seeded from their exports. Returns all records from the three stores.
    """
    exports = Exports(spark, data_dir)
    root = output_folder(spark, output_dir)
    ttl_options = dict(ttl_seconds=ttl_seconds, default_ttls=default_ttls)
    stores = LoggedStores(
        spark, root, prefix=prefix, vector_size=vector_size, **ttl_options
    )
    stores.apply(
        {log: exports[log] for log in EXPORT_NAME_BY_LOG if exports.has(log)},
        exports,
        retain,
    )
    return stores.records()


def stores_compact(
    spark: SparkSession, stores_dir: str, *, retain: int = 1
) -> DataFrame:
    """Compact the streamed and appended data of each store in `stores_dir` and delete all but `retain` versions.

    Safe to run with concurrent writers. Returns each store's folder count before and after compaction, its size in
    bytes before and after cleanup, and the orphaned folders from earlier runs (`left_over`).
    """

    def count_folders(store: Store) -> int:
        return sum(len(table.folders) for table in store.snapshot().tables.values())

    report_rows = []
    for name, store in discover_stores(spark, stores_dir).items():
        folders_before = count_folders(store)
        if isinstance(store, LiveStore):
            store.compact()
        report_rows.append(
            (name, folders_before, count_folders(store), *store.reclaim(retain))
        )
    return spark.createDataFrame(report_rows, _COMPACTION_REPORT_SCHEMA)
