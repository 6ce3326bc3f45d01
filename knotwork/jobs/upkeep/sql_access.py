"""Read access to the stores through Spark SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.output import output_folder
from knotwork.jobs.settings import EXPORTED_AT, VECTOR_SIZE
from knotwork.plans.frames import empty_frame, run_concurrently, union_all
from knotwork.plans.scratch import materialize
from knotwork.sources.catalog import View
from knotwork.sources.schemas import LONG, TEXT, columns
from knotwork.stores import Tables, provision
from knotwork.stores.base import DEFAULT_RETAINED
from knotwork.stores.provisioning import DEFAULT_PREFIX

# Maps each store kind to the owner column to group by and the text expression whose byte length is summed.
_OWNER_AND_TEXT_EXPRS = {
    "embeddings": ("node_id", "''"),
    "inferred_edges": ("source_id", "reasoning"),
    "conversations": ("conversation_id", "content"),
    "cache": ("cache_name", "value"),
}
_USAGE_SQL = """
    SELECT '{stage}' AS stage, '{view.name}' AS table_name, {owner} AS owner_id,
           count(*) AS row_count, coalesce(sum(octet_length({text})), 0) AS text_bytes
    FROM {view} GROUP BY {owner}
"""
_USAGE_REPORT_SCHEMA = columns(
    stage=TEXT, table_name=TEXT, owner_id=TEXT, row_count=LONG, text_bytes=LONG
)


def stores_sql_access(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = DEFAULT_PREFIX,
    database: str | None = None,
    vector_size: int = VECTOR_SIZE,
    as_of: datetime = EXPORTED_AT,
    embeddings: bool = True,
    inferred_edges: bool = True,
    conversations: bool = True,
    cache: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Register the enabled stores as SQL views and query them to report storage usage per owner.

    Usage is reported at two stages: `loaded`, after publishing the exports and the oldest inference run, and
    `maintained`, after clearing the embeddings, applying the latest run and purging rows that expired before `as_of`.
    The views are registered once up front and remain available for SQL queries in the session.
    """
    tables = Tables(spark, data_dir)
    root = output_folder(spark, output_dir)
    store_flags = dict(
        embeddings=embeddings,
        inferred_edges=inferred_edges,
        conversations=conversations,
        cache=cache,
    )
    database = database or spark.catalog.currentDatabase()
    stores = provision(
        spark,
        root,
        prefix=prefix,
        database=database,
        vector_size=vector_size,
        **store_flags,
    )

    def get_inference_run(agg_func: str) -> DataFrame:
        runs = tables["inferred_edge_runs"]
        return runs.filter(F.col("run_no") == runs.agg({"run_no": agg_func}).first()[0])

    stages = {
        "loaded": {
            "embeddings": lambda store: store.load(tables["node_embeddings"]),
            "inferred_edges": lambda store: store.replace(get_inference_run("min")),
            "conversations": lambda store: store.load(tables["chat_turns"]),
            "cache": lambda store: store.load(tables["cache_entries"]),
        },
        "maintained": {
            "embeddings": lambda store: store.clear(),
            "inferred_edges": lambda store: store.replace(get_inference_run("max")),
            "conversations": lambda store: store.purge(as_of),
            "cache": lambda store: store.purge(as_of),
        },
    }

    def query_usage(stage: str, name: str) -> DataFrame:
        owner_col, text_expr = _OWNER_AND_TEXT_EXPRS[stores[name].kind]
        return spark.sql(
            _USAGE_SQL.format(
                stage=stage,
                view=View.named(spark, name, database),
                owner=owner_col,
                text=text_expr,
            )
        )

    def run_stage(stage: str) -> DataFrame:
        run_concurrently(
            spark, lambda store: stages[stage][store.kind](store), stores.values()
        )
        return materialize(
            union_all(
                [
                    empty_frame(spark, _USAGE_REPORT_SCHEMA),
                    *[query_usage(stage, name) for name in stores],
                ]
            )
        )

    reports = [run_stage(stage) for stage in stages]
    for store in stores.values():
        store.reclaim(DEFAULT_RETAINED)
    return union_all(reports)
