"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from knotwork.llm import conversations, jobs
from knotwork.llm.conversations import (
    repair_conversations,
    repair_reports,
    repaired_turns,
)
from knotwork.llm.turn_edits import EditCosts, TurnEditor
from tests.llm.corpus import sorted_row_reprs, write_tables
from tests.support.tables import create_df, records, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# Valid role transitions, keyed by role initial; the empty string is the start state.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def reference_min_cost_edits(
    turns: list[tuple[str, str, str | None]], costs: EditCosts = EditCosts()
) -> tuple:
    """Return the minimum (cost, audit, repaired turns) by exhaustive search over edits of `(role, text, fault)` turns."""

    @cache
    def solve(index: int, prev_role: str, insertions: int) -> tuple:
        candidates = (
            [(0, "", ())] if index == len(turns) and prev_role in ("", "a") else []
        )

        def add_candidate(cost: int, edit: str, emitted: tuple, suffix: tuple) -> None:
            candidates.append((cost + suffix[0], edit + suffix[1], emitted + suffix[2]))

        next_roles = [
            initial for initial in ROLES if initial in ALLOWED_NEXT_ROLES[prev_role]
        ]
        for initial in next_roles if insertions < 4 else ():
            add_candidate(
                costs.insert,
                "I",
                ((ROLES[initial], ""),),
                solve(index, initial, insertions + 1),
            )
        for role, text, fault in turns[index : index + 1]:
            add_candidate(costs.delete, "D", (), solve(index + 1, prev_role, 0))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                if role and role[0] in ALLOWED_NEXT_ROLES[prev_role]:
                    add_candidate(
                        penalty, "K", ((role, text),), solve(index + 1, role[0], 0)
                    )
                for initial in next_roles:
                    add_candidate(
                        penalty + costs.rerole,
                        "R",
                        ((ROLES[initial], text),),
                        solve(index + 1, initial, 0),
                    )
        return min(candidates, default=(10**9, "", ()))

    for index, prev_role in product(reversed(range(len(turns))), ALLOWED_NEXT_ROLES):
        solve(index, prev_role, 0)
    return solve(0, "", 0)


def reference_repair(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected per-conversation reports and all repaired turns."""
    reports, repaired = [], []
    for conv_id in {row[0] for row in rows}:
        conv_turns = [
            (turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        ]
        conv_turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        classified_turns, seen = [], set()
        for _, role, text in conv_turns:
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            faults = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            classified_turns.append(
                (role, text, next((fault for fault in faults if faults[fault]), None))
            )
            seen.add((role, text))
        turn_numbers = {turn for turn, *_ in conv_turns if turn is not None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(turn[2] == fault for turn in classified_turns)
            for fault in conversations.FAULTS
        ]
        invalid_transitions = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(conv_turns)
        )
        cost, audit, turns = reference_min_cost_edits(classified_turns)
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        reports.append(
            (conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, digest)
        )
        repaired += [
            (conv_id, turn_number, *turn) for turn_number, turn in enumerate(turns)
        ]
    return reports, repaired


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "User",
        "usr",
        "sys",
        "",
        None,
    ]
    endings = [".", ".", ".", "!", "? \n", "", "…", ". "]

    def make_turn(conv_id: int | None, turn_number: int | None) -> tuple:
        text = f"line {rng.randint(0, 60)}é{rng.choice(endings)}"
        return (
            conv_id,
            turn_number,
            rng.choice(roles),
            rng.choice([text] * 9 + [None, "", " \t\x0b"]),
        )

    rows = [
        make_turn(conv_id, rng.choice([None, *range(-2, 12)]))
        for conv_id in range(120)
        for _ in range(conv_id % 9)
    ]
    rows += [make_turn(500, i // 2 * 3) for i in range(400)] + [
        make_turn(None, None) for _ in range(60)
    ]
    rows += (
        [(501, 7, "user", "Again.")] * 150
        + [(501, 7, "user", " ")] * 30
        + [(501, 9, "assistant", "Once.")]
    )
    rows += [(502, i, "user", "") for i in range(90)] + [
        (503, 0, "system", "word " * 400_000 + ".")
    ]
    return rows + rows[:40]


def turns_from_symbols(symbols: str) -> list[tuple]:
    faults = {"-": "blank", **dict.fromkeys("SUAO", "truncated")}
    return [(symbol.lower(), "", faults.get(symbol)) for symbol in symbols]


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(3, 4, 1, 0), EditCosts(1, 1, 1, 1), EditCosts(9, 9, 1, 2)],
)
def test_edit_script_minimizes_cost_and_breaks_ties_lexicographically(costs):
    rng, editor = random.Random(1), TurnEditor(costs)
    cases = [
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaoSUA-", repeat=length)
    ]
    cases += [
        "".join(symbol * rng.randint(1, 21) for symbol in rng.choices("suaoUA-", k=5))
        for _ in range(60)
    ]
    for symbols in cases:
        assert (
            editor.script(symbols)[:2]
            == reference_min_cost_edits(turns_from_symbols(symbols), costs)[:2]
        )


def test_million_turn_run_caches_logarithmic_number_of_powers():
    editor = TurnEditor(EditCosts())
    assert editor.script("u" * 1_000_000)[:2] == (500_000, "KR" * 500_000)
    assert len(editor._powers) == 20


@pytest.mark.parametrize("part_bytes", [conversations.PART_BYTES, 450])
def test_repairs_match_reference_regardless_of_part_size(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(conversations, "_MAX_COPIES", 4)
    rows = make_edge_case_turns()
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("key", "fault", "count", "turns", "part", "odd.name")
    }
    parts_df = repair_conversations(
        create_df(spark, TURNS_SCHEMA, *rows)
        .repartition(3)
        .withColumns(conflicting_columns),
        part_bytes=part_bytes,
    )
    expected_reports, expected_turns = reference_repair(rows)
    assert sorted_row_reprs(
        collect_sorted_tuples(repair_reports(parts_df))
    ) == sorted_row_reprs(expected_reports)
    assert sorted_row_reprs(
        collect_sorted_tuples(repaired_turns(parts_df).drop("source_turn"))
    ) == sorted_row_reprs(expected_turns)
    max_audit_length = max(
        len(audit) for (audit,) in collect_sorted_tuples(parts_df.select("audit"))
    )
    assert max_audit_length <= 12 if part_bytes == 450 else max_audit_length >= 400


def test_job_renumbers_repaired_turns_and_records_source_turn(spark, tmp_path):
    rows = [
        (1, 3, "system", "Be brief."),
        (1, 4, "user", "Hi?"),
        (1, 5, "user", "Hi?"),
        (1, 8, "user", "Hello."),
    ]
    repaired_df = jobs.repaired_conversations(
        spark,
        write_tables(tmp_path, conversations=create_df(spark, TURNS_SCHEMA, *rows)),
    )
    assert collect_sorted_tuples(repaired_df, "turn", "role", "source_turn") == [
        (0, "system", 3),
        (1, "user", 4),
        (2, "assistant", 8),
    ]


def test_empty_table_and_invalid_settings(spark):
    assert (
        records(repair_reports(repair_conversations(create_df(spark, TURNS_SCHEMA))))
        == []
    )
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)
