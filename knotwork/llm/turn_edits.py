"""Find the minimum-cost edits that make a conversation's roles match `(system? (user assistant)+)?`.

Each turn is encoded as one symbol: its role's initial (`s`, `u` or `a`) or `o` for any other role, uppercased if the
turn is truncated, or `-` if it must be deleted. Each symbol maps to a min-plus transition matrix over the four states
of the role automaton, so runs of identical symbols use binary exponentiation. An audit string records the edits by
their initials: Delete, Insert, Keep and Rerole. Cost ties go to the lexicographically smallest audit string.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
OTHER_ROLE, DOOMED = "o", "-"
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_CLOSING_AUDIT = ("", "II", "I", "")
Costs = tuple[float, ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost something, and a truncated turn must not earn anything"
            )


class EditScript(NamedTuple):
    """An edit sequence, with each output turn's source index (-1 if inserted) and new role (None if unchanged)."""

    cost: int
    audit: str
    picks: list[tuple[int, str | None]]


class PartTransition(NamedTuple):
    """The optimal path between two states through one conversation part. `rank` orders the part's audit strings."""

    entry: int
    exit: int
    cost: int
    rank: int
    turn_count: int


class PartBoundary(NamedTuple):
    """The entry and exit states of a `part` on the conversation's optimal path. The last part has no `exit`."""

    part: int
    part_no: int
    part_count: int
    first_turn: int
    entry: int
    exit: int | None


class TurnEditor:
    """Computes minimum-cost edits. Matrix powers and unrolled runs are memoized, since their number is bounded."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._closing = tuple(len(audit) * costs.insert for audit in _CLOSING_AUDIT)
        self._powers: dict[tuple[str, int], list[Costs]] = {}
        self._unrolled: dict[tuple[str, int, int, Costs], tuple[str, int]] = {}

    def script(
        self, symbols: str, entry_state: int = START, exit_state: int | None = None
    ) -> EditScript:
        """Return the optimal edits from `entry_state` to `exit_state`, by default the end of a valid conversation."""
        cost, audit, end_state = self._best_audits(symbols, exit_state, [entry_state])[
            entry_state
        ]
        audit += _CLOSING_AUDIT[end_state] if exit_state is None else ""
        output_turns, index, state = [], 0, entry_state
        for edit in audit:
            if edit != "D":
                output_turns.append(
                    (
                        -1 if edit == "I" else index,
                        None if edit == "K" else _EXPECTED_ROLE[state],
                    )
                )
                state = (
                    AFTER_SYSTEM
                    if edit == "K" and symbols[index] in "sS"
                    else _STATE_AFTER_EXPECTED_ROLE[state]
                )
            index += edit != "I"
        return EditScript(cost, audit, output_turns)

    def crossings(self, symbols: str) -> list[PartTransition]:
        """Return one conversation part's optimal transition for each feasible state pair, as input to `chain`."""
        paths = sorted(
            (audit, entry_state, exit_state, cost)
            for exit_state in STATES
            for entry_state, (cost, audit, _) in self._best_audits(
                symbols, exit_state, STATES
            ).items()
        )
        return [
            PartTransition(*path, rank, len(audit) - audit.count("D"))
            for rank, (audit, *path) in enumerate(paths)
        ]

    def chain(
        self, parts: Iterable[tuple[int, list[PartTransition]]]
    ) -> Iterator[PartBoundary]:
        """Yield the optimal part boundaries in reverse order, given the ordered parts and their transitions."""
        best, part_count = {START: (0, 0, 0, None)}, 0
        for part_count, (part, transitions) in enumerate(parts, 1):
            paths = sorted(
                (best[path.entry][1], path.rank, path)
                for path in transitions
                if path.entry in best
            )
            next_best = {}
            for rank, (*_, path) in enumerate(paths):
                cost, _, turn_count, backptr = best[path.entry]
                candidate = (
                    cost + path.cost,
                    rank,
                    turn_count + path.turn_count,
                    (backptr, part, turn_count, path.entry),
                )
                next_best[path.exit] = (
                    min(next_best[path.exit], candidate)
                    if path.exit in next_best
                    else candidate
                )
            best = next_best
        *_, backptr = min(
            (cost + self._closing[state], rank, backptr)
            for state, (cost, rank, _, backptr) in best.items()
        )
        exit_state = None
        for part_no in reversed(range(part_count)):
            backptr, part, first_turn, entry_state = backptr
            yield PartBoundary(
                part, part_no, part_count, first_turn, entry_state, exit_state
            )
            exit_state = entry_state

    def _best_audits(
        self, symbols: str, exit_state: int | None, entry_states: Iterable[int]
    ) -> dict[int, tuple[int, str, int]]:
        """Return the cost, audit string and end state for each entry state that can reach `exit_state`."""
        cost_to_go = (
            self._closing
            if exit_state is None
            else tuple(0 if state == exit_state else math.inf for state in STATES)
        )
        segments = []
        for symbol, run in groupby(reversed(symbols)):
            length = sum(1 for _ in run)
            for bit in range(length.bit_length()):
                if length >> bit & 1:
                    segments.append((symbol, bit, cost_to_go))
                    cost_to_go = _min_plus_multiply(
                        self._power(symbol, bit), cost_to_go
                    )
        results = {}
        for entry_state in (
            entry_state
            for entry_state in entry_states
            if cost_to_go[entry_state] < math.inf
        ):
            audits, state = [], entry_state
            for symbol, bit, suffix_costs in reversed(segments):
                audit, state = self._unroll(symbol, bit, state, suffix_costs)
                audits.append(audit)
            results[entry_state] = cost_to_go[entry_state], "".join(audits), state
        return results

    def _power(self, symbol: str, bit: int) -> list[Costs]:
        """Return the matrix of minimum state-to-state costs over 2^bit repetitions of `symbol`."""
        if (symbol, bit) not in self._powers:
            if bit:
                half_power = self._power(symbol, bit - 1)
                rows = zip(
                    *[
                        _min_plus_multiply(half_power, column)
                        for column in zip(*half_power)
                    ]
                )
            else:
                rows = [[math.inf] * len(STATES) for _ in STATES]
                for state, row in enumerate(rows):
                    for _, cost, next_state in self._moves(state, symbol):
                        row[next_state] = min(row[next_state], cost)
            self._powers[symbol, bit] = [tuple(row) for row in rows]
        return self._powers[symbol, bit]

    def _unroll(
        self, symbol: str, bit: int, state: int, cost_to_go: Costs
    ) -> tuple[str, int]:
        """Return the audit string and end state for 2^bit repetitions of `symbol`. Only relative costs-to-go matter."""
        min_cost = min(cost_to_go)
        key = symbol, bit, state, tuple(cost - min_cost for cost in cost_to_go)
        if key not in self._unrolled:
            if bit:
                prefix, mid_state = self._unroll(
                    symbol,
                    bit - 1,
                    state,
                    _min_plus_multiply(self._power(symbol, bit - 1), cost_to_go),
                )
                suffix, end_state = self._unroll(symbol, bit - 1, mid_state, cost_to_go)
                self._unrolled[key] = prefix + suffix, end_state
            else:
                transitions = self._moves(state, symbol)
                self._unrolled[key] = min(
                    (cost + cost_to_go[end_state], audit, end_state)
                    for audit, cost, end_state in transitions
                )[1:]
        return self._unrolled[key]

    def _moves(self, state: int, symbol: str) -> Iterator[tuple[str, int, int]]:
        """Yield (audit, cost, next state) for each transition consuming one turn. A third insert would only cycle."""
        penalty = self._costs.truncated if symbol.isupper() else 0
        for inserts in ("", "I", "II"):
            insert_cost = len(inserts) * self._costs.insert
            yield inserts + "D", insert_cost + self._costs.delete, state
            if symbol.lower() == _EXPECTED_ROLE[state][0]:
                yield inserts + "K", insert_cost + penalty, _STATE_AFTER_EXPECTED_ROLE[
                    state
                ]
            elif symbol != DOOMED:
                yield inserts + "R", insert_cost + penalty + self._costs.rerole, _STATE_AFTER_EXPECTED_ROLE[
                    state
                ]
            if symbol.lower() == "s" and state == START:
                yield inserts + "K", insert_cost + penalty, AFTER_SYSTEM
            state = _STATE_AFTER_EXPECTED_ROLE[state]


def _min_plus_multiply(matrix: list[Costs], cost_to_go: Costs) -> Costs:
    return tuple(
        min(step_cost + suffix_cost for step_cost, suffix_cost in zip(row, cost_to_go))
        for row in matrix
    )
