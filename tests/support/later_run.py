"""A second Spark application that reuses the first one's stores and collects task metrics from the event log.

Run as `python -m tests.support.later_run FOLDER`. Results are written to `found.json` in that directory.
"""

import json
import sys
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path
from knotwork.session import build_session

ROW_COUNT = 200_000
PURGED_AT = datetime(2026, 1, 1, tzinfo=UTC)
# Each generated row can be used as an edge of a ring graph, an embedding, an inferred edge or a cache entry.
COLUMNS = {
    **dict.fromkeys(
        ["id", "name", "node_id", "source_id", "key", "embedding_hash"], "string(id)"
    ),
    **dict.fromkeys(
        ["type", "cache_name", "embedding_model", "embedding_version"], "'x'"
    ),
    "target_id": f"string((id + 1) % {ROW_COUNT})",
    "value": "md5(string(id))",
    "sources": "array('graph')",
    "expires_at": "if(id % 2 = 0, timestamp'2025-01-01', NULL)",
}


def make_numbered_rows(spark, *range_args: int):
    return spark.range(*range_args).selectExpr(
        *[f"{expr} AS {name}" for name, expr in COLUMNS.items()]
    )


def aggregate_task_metrics(event_log: Path) -> dict[str, Counter]:
    """Sum the input, shuffle write and output record counts of the tasks in each job group."""
    group_by_stage, totals = {}, defaultdict(Counter)
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            group_by_stage |= dict.fromkeys(
                event["Stage IDs"], event["Properties"].get("spark.jobGroup.id")
            )
        elif metrics := event.get("Task Metrics"):
            totals[group_by_stage[event["Stage ID"]]].update(
                read=metrics["Input Metrics"]["Records Read"],
                shuffled=metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                written=metrics["Output Metrics"]["Records Written"],
            )
    return totals
