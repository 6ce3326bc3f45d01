"""Jobs for paginated node search by name and by facet."""

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs.output import open_output
from knotwork.operators import paging, selection
from knotwork.operators.attributes import decoded_values
from knotwork.sources.schemas import Graph
from knotwork.stores import Tables


def search_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return a page of nodes, the total match count and a `has_more` flag for each name search.

    Writes the results to `pages` and the returned nodes' attributes to `nodes`, one value per row.
    """
    tables = Tables(spark, data_dir)
    requests = tables.requests("search").select(
        "request_id", "search_text", "page_offset", "page_limit"
    )
    return _build_page_results(tables.graph(), requests, ["name"], output_dir)


def filter_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return a page of nodes and the total match count for each filter on type, name, attributes and tags.

    Writes the results to `pages` and the returned nodes' attributes to `nodes`, one value per row.
    """
    tables = Tables(spark, data_dir)
    return _build_page_results(
        tables.graph(), tables.requests("filter"), [], output_dir
    )


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each filter's matches by node type and by tag to support drill-down."""
    tables = Tables(spark, data_dir)
    return selection.facet_counts(tables.graph(), tables.requests("filter"))


def page_all_nodes(
    spark: SparkSession, data_dir: str, *, page_size: int = paging.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate all nodes in a stable order for serving."""
    nodes = Tables(spark, data_dir)["graph_nodes"].select("id", "name")
    return paging.paginate_nodes(nodes, page_size).withColumnRenamed("id", "node_id")


def _build_page_results(
    graph: Graph, requests: DataFrame, extra_cols: list[str], output_dir: str | None
) -> DataFrame:
    """Build and publish the requested pages. Attributes are read after pagination, only for the returned nodes."""
    matcher = selection.build_node_matcher(graph.properties, requests)
    page_rows = paging.get_requested_pages(
        graph.nodes, matcher, requests
    ).withColumnRenamed("id", "node_id")
    output = open_output(requests.sparkSession, output_dir)
    pages = output.stage(
        page_rows.select(
            "request_id", "item_no", "node_id", *extra_cols, "total", "has_more"
        )
    )
    nodes = decoded_values(graph, output.read(pages).select("node_id"))
    return output.supersede({"pages": pages, "nodes": nodes})["pages"]
