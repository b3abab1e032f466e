"""Find the minimum-cost edits that make a conversation's role sequence valid.

A valid sequence is either empty or an optional system turn followed by user/assistant pairs. A
*move* is a transition between two states of this grammar that consumes one row, including any
insertions before it. Repair is modelled as a lightest derivation problem: items are moves and
repaired prefixes, and each deduction combines two items into a third. Knuth's generalisation of
Dijkstra's algorithm (1977) finalises the items in order of weight.

A weight is ``(cost, audit)``, where the audit has one letter per edit. A move's audit starts with a
space, a placeholder for the preceding edits that sorts before every edit letter. A combined weight
is therefore never less than either input, as the priority queue requires.

A conversation is encoded as its *shape*, one symbol per row: ``s``, ``u``, ``a`` or ``o`` (other)
for the role, in upper case if the text is truncated; ``x`` for a row that must be deleted; and
``$`` as the end marker.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, DONE = STATES = range(5)
MUST_GO, END = "x", "$"

# Maps each state to the next expected role and the resulting state.
_EXPECTED_TRANSITIONS = {
    START: ("user", USER),
    SYSTEM: ("user", USER),
    USER: ("assistant", ASSISTANT),
    ASSISTANT: ("user", USER),
}

Weight = tuple[int, str]


class EditCosts(NamedTuple):
    """Edit costs and the penalty for keeping truncated text. ``insert`` must be positive."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Move(NamedTuple):
    entry: int
    exit: int
    cost: int
    audit: str


def find_min_cost_derivations(
    axioms: Iterable[tuple[Weight, tuple]],
    deductions: Iterable[tuple[tuple, tuple, tuple]],
    goals: Iterable[tuple],
) -> dict[tuple, Weight]:
    """Return each derivable goal's minimum weight. A deduction is ``(left, right, conclusion)``."""
    deductions_by_premise = defaultdict(list)
    for deduction in deductions:
        for premise in deduction[:2]:
            deductions_by_premise[premise].append(deduction)
    heap = sorted(axioms)
    finalised = {}
    goal_weights = {}
    goals = set(goals)
    while heap and len(goal_weights) < len(goals):
        weight, item = heapq.heappop(heap)
        if item in finalised:
            continue
        finalised[item] = weight
        if item in goals:
            goal_weights[item] = weight
        for left, right, conclusion in deductions_by_premise[item]:
            if left in finalised and right in finalised and conclusion not in finalised:
                (cost, audit), (right_cost, right_audit) = (
                    finalised[left],
                    finalised[right],
                )
                heapq.heappush(
                    heap, ((cost + right_cost, audit + right_audit[1:]), conclusion)
                )
    return goal_weights


def build_row_moves(costs: EditCosts) -> dict[str, list[Move]]:
    """Map each shape symbol to its minimum-cost move between each reachable pair of states."""
    axioms, deductions, symbols = [], [], f"suaoSUAO{MUST_GO}{END}"

    def add_axiom(symbol: str, entry: int, exit: int, cost: int, edit: str) -> None:
        axioms.append(((cost, f" {edit}"), (symbol, entry, exit)))

    for state, (role, next_state) in _EXPECTED_TRANSITIONS.items():
        add_axiom("insert", state, next_state, costs.insert, "I")
        add_axiom(MUST_GO, state, state, costs.delete, "D")
        for symbol in "suaoSUAO":
            penalty = costs.truncated * symbol.isupper()
            add_axiom(symbol, state, state, costs.delete, "D")
            add_axiom(symbol, state, next_state, costs.rerole + penalty, "R")
            if symbol.lower() == role[0]:
                add_axiom(symbol, state, next_state, penalty, "K")
            elif (symbol.lower(), state) == ("s", START):
                add_axiom(symbol, state, SYSTEM, penalty, "K")
        deductions += [
            (
                ("insert", state, next_state),
                (symbol, next_state, exit),
                (symbol, state, exit),
            )
            for symbol in symbols
            for exit in STATES
        ]
    for state in (START, ASSISTANT):
        add_axiom(END, state, DONE, 0, "")
    weights = find_min_cost_derivations(
        axioms, deductions, [conclusion for *_, conclusion in deductions]
    )
    moves = defaultdict(list)
    for (symbol, entry, exit), (cost, audit) in weights.items():
        moves[symbol].append(Move(entry, exit, cost, audit[1:]))
    return dict(moves)


def find_min_cost_moves(
    steps: Sequence[Sequence[Move]], entry: int, exits: Iterable[int] = STATES
) -> list[Move]:
    """Return the minimum-cost path from ``entry`` to each reachable exit, one move per step."""
    axioms = [((0, ""), ("repaired", 0, entry))]
    deductions = []
    for step_idx, moves in enumerate(steps):
        for move in moves:
            item = "move", step_idx, move.entry, move.exit
            axioms.append(((move.cost, f" {move.audit}"), item))
            deductions.append(
                (
                    ("repaired", step_idx, move.entry),
                    item,
                    ("repaired", step_idx + 1, move.exit),
                )
            )
    goals = [("repaired", len(steps), exit) for exit in exits]
    weights = find_min_cost_derivations(axioms, deductions, goals)
    return [Move(entry, exit, *weight) for (_, _, exit), weight in weights.items()]


def as_one_step(steps: Sequence[Sequence[Move]]) -> list[Move]:
    """Merge several steps into one, replacing each audit with a letter encoding its sort rank.

    Unless the steps end the conversation, each audit ends with the last row's edit. No audit is
    then a prefix of another, so the letters break ties exactly as the full audits would.
    """
    moves = [
        move
        for entry in _EXPECTED_TRANSITIONS
        for move in find_min_cost_moves(steps, entry)
    ]
    ranked = enumerate(sorted(moves, key=lambda move: move.audit), ord("A"))
    return [move._replace(audit=chr(rank)) for rank, move in ranked]


def chosen_moves(steps: Sequence[Sequence[Move]], entry: int, exit: int) -> list[Move]:
    """Return the moves on the minimum-cost path through steps built by :func:`as_one_step`."""
    [path] = find_min_cost_moves(steps, entry, [exit])
    return [
        move
        for moves, rank in zip(steps, path.audit)
        for move in moves
        if move.audit == rank
    ]


def replay_edits(path: Move) -> list[tuple[int | None, str | None]]:
    """Return each repaired turn's source row (None if inserted) and new role (None if kept)."""
    turns, state, row_idx = [], path.entry, 0
    starts_with_system = _has_system_turn(path)
    for edit in path.audit:
        if edit != "D":
            role, next_state = _EXPECTED_TRANSITIONS[state]
            turns.append(
                (None if edit == "I" else row_idx, None if edit == "K" else role)
            )
            state = SYSTEM if state == START and starts_with_system else next_state
        row_idx += edit != "I"
    return turns


def _has_system_turn(path: Move) -> bool:
    """Detect a leading system turn from turn count parity, since user and assistant alternate."""
    n_turns = len(path.audit) - path.audit.count("D")
    return path.entry == START and n_turns % 2 != (path.exit == USER)
