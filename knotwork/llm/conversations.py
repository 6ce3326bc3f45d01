"""Repair chat logs so that each has an optional system turn followed by strictly alternating user and assistant turns.

A typical conversation fits in one part and is collected in a single shuffle. An oversized one is split into ordered
parts of bounded size. Each part computes its transition cost between every pair of states, these small summaries are
chained to select the boundary states, and each part is then edited between its entry and exit states. The edits do not
depend on how a conversation is split. Only one character per turn is sent to Python; the texts stay in the JVM.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from knotwork.llm.columns import nulls_last_key, text_or_empty
from knotwork.llm.turn_edits import (
    DOOMED,
    OTHER_ROLE,
    START,
    PartTransition,
    EditCosts,
    PartBoundary,
    TurnEditor,
)
from knotwork.plans.scratch import materialize, materialize_with_metric, release
from knotwork.plans.skew import (
    broadcast_if_small,
    join_skewed,
    materialize_and_broadcast_if_small,
    materialize_with_size,
    where_in,
    where_not_in,
)
from knotwork.plans.slices import RangeSlices

PART_BYTES = 4 * 2**20
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_TURN_BYTES = 64
_HEAD_LENGTH = 64
_MAX_COPIES = 4096
_LINKS_PER_BATCH = 10_000

_SELECTED_TURN_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_EDIT_SCRIPT_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "picks": pa.list_(_SELECTED_TURN_TYPE)}
)
_CROSSINGS_TYPE = pa.list_(pa.struct(dict.fromkeys(PartTransition._fields, pa.int64())))
_LINK_SCHEMA = pa.schema(
    {"key": pa.string(), **dict.fromkeys(PartBoundary._fields, pa.int64())}
)


def repair_conversations(
    turns: DataFrame,
    *,
    costs: EditCosts = EditCosts(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Apply minimum-cost edits to rows of `conv_id`, `turn`, `role` and `text`; return one row per conversation part.

    A turn's fault is the first that applies: blank (only ASCII whitespace), duplicate (role and text seen earlier) or
    truncated (not ending in `.`, `!` or `?`). Blank and duplicate turns are deleted. Roles are identified by their
    first letter.

    Each part has its `conv_id`, zero-based `part_no` and `part_count`; the `COUNT_COLUMNS` (missing turn numbers,
    faults, invalid role transitions and edit cost); its segment of the `audit` (see `turn_edits`); and the repaired
    `turns`, each with a consecutively renumbered `turn`, `role`, `text` and `source_turn`. Inserted turns have empty
    text. `part_bytes` limits the part size and has no other effect.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text; repeated rows are duplicates. A null
    role or text is treated as empty. Rows with a null id form one conversation. A very long text enlarges only its own
    part. Other columns are ignored, and empty input produces an empty result.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    editor = TurnEditor(costs)
    rows = turns.select(
        nulls_last_key(F.col("conv_id")).alias("key"),
        "conv_id",
        F.col("turn").cast("long"),
        *[text_or_empty(name).alias(name) for name in ("role", "text")],
    )
    sizes = rows.groupBy("key").agg(F.sum(_estimate_bytes(F.lit(1))).alias("bytes"))
    oversized_keys, key_bytes = materialize_with_size(
        sizes.where(F.col("bytes") > part_bytes).select("key")
    )
    if not key_bytes:
        release(oversized_keys)
        return _apply_edits(_build_single_part(rows), editor)
    oversized_keys = broadcast_if_small(oversized_keys, key_bytes)
    split_parts = _split_into_linked_parts(
        where_in(rows, oversized_keys, "key"), editor, part_bytes
    )
    return _apply_edits(
        _build_single_part(where_not_in(rows, oversized_keys, "key")), editor
    ).union(_apply_edits(split_parts, editor))


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode repaired parts into one row per turn: `conv_id`, `turn`, `role`, `text` and `source_turn`."""
    return parts.select("conv_id", F.inline("turns"))


def repair_reports(parts: DataFrame) -> DataFrame:
    """Return each conversation's `COUNT_COLUMNS`, full `audit` and the `repaired_sha256` of its `role:text` lines.

    SHA-256 digests cannot be merged, so the parts of a long conversation are streamed through one hash in batches.
    """
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    is_single_part = F.col("part_count") == 1
    single_part_reports = parts.where(is_single_part).select(
        "conv_id", *COUNT_COLUMNS, "audit", F.sha2(lines, 256).alias("repaired_sha256")
    )

    def aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_rows = (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        )
        for conv_id, group in groupby(part_rows, lambda row: row["conv_id"][0]):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for (part,) in map(pa.RecordBatch.to_pylist, group):
                totals = {name: total + part[name] for name, total in totals.items()}
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"])
                    separator = b"\n"
            report = {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.record_batch(
                {name: pa.repeat(value, 1) for name, value in report.items()}
            )

    split_parts = parts.where(~is_single_part).select(
        "conv_id",
        "part_no",
        *COUNT_COLUMNS,
        "audit",
        lines.cast("binary").alias("lines"),
    )
    sorted_parts = split_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part_no"
    )
    return single_part_reports.union(
        sorted_parts.mapInArrow(
            aggregate_parts, single_part_reports.schema.toNullable()
        )
    )


def _build_single_part(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn"))
        > 1
    )
    classified = rows.repartition("key").withColumn(
        "fault", _classify_fault(is_duplicate)
    )
    grouped = classified.groupBy("key", "conv_id").agg(
        F.sort_array(F.collect_list(_turn_struct())).alias("turns")
    )
    boundary = {
        "part_no": 0,
        "part_count": 1,
        "first_turn": 0,
        "entry": START,
        "exit": None,
    }
    boundary_columns = {
        name: F.lit(value).cast("long") for name, value in boundary.items()
    }
    return grouped.withColumns(
        {
            **boundary_columns,
            "before": F.lit(None).cast("struct<turn: long, initial: string>"),
        }
    )


def _split_into_linked_parts(
    rows: DataFrame, editor: TurnEditor, part_bytes: int
) -> DataFrame:
    """Split oversized conversations into parts, each with its `PartBoundary` and the preceding turn (`before`)."""
    entries, entry_count = materialize_with_metric(_count_duplicates(rows))
    slices = RangeSlices(
        entries,
        ["key"],
        ["turn", "role", "head"],
        entry_count,
        then_by=["text", "chunk"],
    )
    entry_bytes = _estimate_bytes(F.col("copies"))
    turn_marker = F.struct("turn", _role_initial(F.col("role")).alias("initial"))
    numbered = slices.scan(
        _with_faults(entries),
        sums={"reach": entry_bytes},
        latest={"before": turn_marker},
    )
    numbered = materialize(
        numbered.withColumn(
            "part", F.floor((F.col("reach") - entry_bytes) / part_bytes)
        ).drop("head")
    )
    release(entries)

    @F.arrow_udf(from_arrow_type(_CROSSINGS_TYPE))
    def compute_transitions(symbols: pa.Array) -> pa.Array:
        return pa.array(map(editor.crossings, symbols.to_pylist()), _CROSSINGS_TYPE)

    def resolve_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("key")
        ):
            boundary_iter = editor.chain(
                (
                    row["part"],
                    [PartTransition(**transition) for transition in row["ways"]],
                )
                for row in group
            )
            while records := [
                {"key": key, **boundary._asdict()}
                for boundary in islice(boundary_iter, _LINKS_PER_BATCH)
            ]:
                yield pa.RecordBatch.from_pylist(records, _LINK_SCHEMA)

    parts_without_text = _collect_parts(numbered.withColumn("text", F.lit("")))
    transitions = parts_without_text.select(
        "key", "part", compute_transitions(_encode_turns()).alias("ways")
    )
    boundaries = (
        transitions.repartition("key")
        .sortWithinPartitions("key", "part")
        .mapInArrow(resolve_boundaries, from_arrow_schema(_LINK_SCHEMA))
    )
    return _collect_parts(numbered).join(
        materialize_and_broadcast_if_small(boundaries), ["key", "part"]
    )


def _count_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse identical rows into one entry with a `copies` count, splitting large counts into several `chunk`s."""
    chunks = F.explode(
        F.sequence(F.lit(0), F.expr(f"(count - 1) div {_MAX_COPIES}"))
    ).alias("chunk")
    return (
        rows.groupBy(*rows.columns)
        .count()
        .select("*", chunks)
        .select(
            *rows.columns,
            "chunk",
            F.least(F.col("count") - F.col("chunk") * _MAX_COPIES, F.lit(_MAX_COPIES))
            .cast("int")
            .alias("copies"),
            F.substring("text", 1, _HEAD_LENGTH).alias("head"),
            F.sha2("text", 256).alias("digest"),
        )
    )


def _with_faults(entries: DataFrame) -> DataFrame:
    message_keys = ["key", "role", "digest"]
    position = F.struct("turn", "chunk")
    occurrences = entries.groupBy(*message_keys).agg(
        F.min(position).alias("first"), F.count("*").alias("uses")
    )
    joined = join_skewed(
        entries, occurrences.where(F.col("uses") > 1), message_keys, "left"
    )
    return joined.withColumn("fault", _classify_fault(position > F.col("first"))).drop(
        "digest", "first", "uses"
    )


def _collect_parts(entries: DataFrame) -> DataFrame:
    """Aggregate entries into one row per part. Duplicates expand back to turns, without text as they will be deleted."""
    fault = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    duplicate_turn = (
        _turn_struct().withField("text", F.lit("")).withField("fault", fault)
    )
    turns = F.concat(
        F.array(_turn_struct()), F.array_repeat(duplicate_turn, F.col("copies") - 1)
    ).alias("turns")
    return entries.groupBy("key", "conv_id", "part").agg(
        F.flatten(
            F.sort_array(F.collect_list(F.struct("reach", turns)))["turns"]
        ).alias("turns"),
        F.min_by("before", "reach").alias("before"),
    )


def _apply_edits(parts: DataFrame, editor: TurnEditor) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_EDIT_SCRIPT_TYPE))
    def compute_edit_scripts(
        symbols: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        inputs = list(zip(symbols.to_pylist(), entries.to_pylist(), exits.to_pylist()))
        index_by_input = {
            args: index for index, args in enumerate(dict.fromkeys(inputs))
        }
        scripts = pa.array(
            [editor.script(*args) for args in index_by_input], _EDIT_SCRIPT_TYPE
        )
        return scripts.take(
            pa.array([index_by_input[args] for args in inputs], pa.int32())
        )

    def build_repaired_turn(selection: Column, index: Column) -> Column:
        source = F.get("turns", selection["source"])
        return F.struct(
            (F.col("first_turn") + index).alias("turn"),
            F.coalesce(selection["role"], source["role"]).alias("role"),
            text_or_empty(source["text"]).alias("text"),
            source["turn"].alias("source_turn"),
        )

    def is_invalid_transition(turn: Column, index: Column) -> Column:
        previous_initial = F.coalesce(
            _role_initial(F.get("turns", index - 1)["role"]), "before.initial"
        )
        return ~F.concat(previous_initial, _role_initial(turn["role"])).isin(
            *_VALID_ROLE_TRANSITIONS
        )

    def count_faults(fault: str) -> Column:
        return (
            F.size(F.filter("turns", lambda turn: turn["fault"] == fault))
            .cast("long")
            .alias(fault)
        )

    turn_numbers = F.array_distinct(
        F.array_compact(F.array_append("turns.turn", F.col("before.turn")))
    )
    missing_count = F.try_subtract(
        F.array_max(turn_numbers) - (F.size(turn_numbers) - 1),
        F.array_min(turn_numbers),
    )
    return parts.withColumn(
        "script", compute_edit_scripts(_encode_turns(), "entry", "exit")
    ).select(
        "conv_id",
        "part_no",
        "part_count",
        F.when(F.size(turn_numbers) > 0, missing_count).otherwise(0).alias("gaps"),
        *map(count_faults, FAULTS),
        F.size(F.filter("turns", is_invalid_transition)).cast("long").alias("illegal"),
        "script.cost",
        "script.audit",
        F.transform("script.picks", build_repaired_turn).alias("turns"),
    )


def _turn_struct() -> Column:
    return F.struct("turn", "role", "text", "fault")


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = F.substring(F.rtrim("text", F.lit(_WHITESPACE)), -1, 1)
    return (
        F.when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_ENDS), TRUNCATED)
    )


def _encode_turns() -> Column:
    def encode_turn(turn: Column) -> Column:
        initial = _role_initial(turn["role"])
        fault = turn["fault"]
        role_code = F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
        return (
            F.when(fault.isNull(), role_code)
            .when(fault == TRUNCATED, F.upper(role_code))
            .otherwise(DOOMED)
        )

    return F.array_join(F.transform("turns", encode_turn), "")


def _role_initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _estimate_bytes(copies: Column) -> Column:
    return F.octet_length("text") + (
        F.octet_length("role") + _TURN_BYTES
    ) * copies.cast("long")
