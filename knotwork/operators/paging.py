"""Stable pagination of nodes, ordered by id."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.plans.frames import repartition_small_scan
from knotwork.plans.scratch import materialize_with_metric
from knotwork.plans.skew import broadcast_if_small, estimate_row_bytes
from knotwork.plans.slices import SLICE, RangeSlices, number_all_rows

DEFAULT_PAGE_SIZE = 100


def get_requested_pages(
    nodes: DataFrame, match_nodes: Callable[[DataFrame], DataFrame], requests: DataFrame
) -> DataFrame:
    """Return each request's page of nodes, with `request_id`, `item_no`, `total` and `has_more`.

    `match_nodes` must return one row per `request_id` and matching node, preserving the node columns.
    A page skips `page_offset` matches and takes `page_limit`; a null limit returns all matches. An empty page
    is returned as a single row with `item_no` 0, so that its total is still reported.

    A first pass counts matches per id range to find the ranges that overlap each page. Only the nodes in
    those ranges are matched again, shuffled and sorted, regardless of the offset.
    """
    skip = (
        F.when(F.col("page_limit").isNull(), 0)
        .otherwise(F.greatest("page_offset", F.lit(0)))
        .cast("long")
    )
    end = F.when(
        F.col("page_limit").isNotNull(), skip + F.greatest("page_limit", F.lit(0))
    )
    page_bounds = requests.select("request_id", skip.alias("skip"), end.alias("end"))
    has_more = F.coalesce(F.col("end") < F.col("total"), F.lit(False)).alias("has_more")

    matches = match_nodes(
        RangeSlices(nodes, [], ["id"]).tag(repartition_small_scan(nodes, "id"))
    )
    request_window = Window.partitionBy("request_id")
    slice_counts = (
        page_bounds.join(
            matches.groupBy("request_id", SLICE).count(), "request_id", "left"
        )
        .fillna({"count": 0})
        .withColumns(
            {
                "before": F.sum("count").over(request_window.orderBy(SLICE))
                - F.col("count"),
                "total": F.sum("count").over(request_window),
            }
        )
    )
    overlaps_page = F.greatest("before", "skip") < F.least(
        F.col("before") + F.col("count"), "end"
    )
    metrics = F.struct(
        F.sum(estimate_row_bytes(slice_counts)),
        F.collect_set(F.when(overlaps_page, F.col(SLICE))),
    )
    ranges, (range_bytes, page_slice_ids) = materialize_with_metric(
        slice_counts, metrics
    )

    item_no = F.col("before") + F.row_number().over(
        Window.partitionBy("request_id", SLICE).orderBy("id")
    )
    items = (
        matches.filter(f"{SLICE} IN ({', '.join(map(str, page_slice_ids)) or 'NULL'})")
        .join(
            broadcast_if_small(ranges.filter(overlaps_page), range_bytes),
            ["request_id", SLICE],
        )
        .withColumn("item_no", item_no)
        .filter(
            (F.col("item_no") > F.col("skip"))
            & (F.col("item_no") <= F.least("end", "total"))
        )
        .select("request_id", *nodes.columns, "item_no", "total", has_more)
    )
    empty_pages = ranges.filter(
        (F.col("before") == 0) & (F.col("skip") >= F.least("end", "total"))
    ).select("request_id", F.lit(0).cast("long").alias("item_no"), "total", has_more)
    return items.unionByName(empty_pages, allowMissingColumns=True)


def paginate_nodes(nodes: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return every node with its `item_no` and its page's `page_offset`, `total` and `has_more`."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    numbered, total = number_all_rows(nodes, ["id"], "item_no")
    page_offset = F.col("item_no") - 1 - (F.col("item_no") - 1) % page_size
    return numbered.withColumns(
        {
            "page_offset": page_offset,
            "total": F.lit(total).cast("long"),
            "has_more": page_offset + page_size < total,
        }
    )
