"""Minimum-cost edits that make conversation turns alternate, using dynamic programming with checkpointing.

Role initials must match ``(s?(ua)+)?``, which is recognised by a four-state automaton. A backward pass computes the
minimum remaining cost from each state before each turn, storing only every sqrt(n)-th cost vector. The forward pass
recomputes these vectors one block at a time and always picks the first optimal edit in ASCII order. An edit is
optimal if its cost plus the remaining cost after it equals the minimum.

Each turn is encoded as one character: its role's initial, or ``x`` for any other role; uppercase if its text is
truncated; and ``-`` if it must be deleted.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Indexed by state: the next state for each allowed role initial, and the role that an edit must supply.
TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
EXPECTED_ROLE = ("user", "user", "assistant", "user")

OTHER_ROLE, MUST_GO = "x", "-"

# The minimum remaining cost from each state.
Costs = tuple[float, ...]


class EditCosts(NamedTuple):
    """Edit costs as positive integers, except ``truncated``, which may be 0. Keeping a valid turn is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Edit(NamedTuple):
    """A single edit, where ``letter`` is D (delete), I (insert), K (keep) or R (reassign the role).

    ``state`` is the state after the edit. Only I and R set ``role``.
    """

    letter: str
    cost: int
    state: int
    role: str | None = None


def min_cost_edits(
    turns: str,
    edit_costs: EditCosts,
    state: int = START,
    suffix_costs: Costs | None = None,
) -> Iterator[Edit]:
    """Yield the minimum-cost edits for ``turns``, starting from ``state``.

    ``suffix_costs`` holds the remaining costs after these turns, or is None if nothing follows.
    """
    end_costs = final_costs(edit_costs) if suffix_costs is None else suffix_costs
    block_size = math.isqrt(len(turns)) + 1
    blocks = [
        turns[start : start + block_size] for start in range(0, len(turns), block_size)
    ]
    checkpoints = [end_costs]
    for block in reversed(blocks[1:]):
        checkpoints.append(costs_before(block, checkpoints[-1], edit_costs))
    for block in blocks:
        costs = [checkpoints.pop()]
        for turn in reversed(block):
            costs.append(_step_back(turn, costs[-1], edit_costs))
        for turn in block:
            current_costs, next_costs = costs.pop(), costs[-1]
            while (
                edit := _first_optimal_edit(
                    turn, state, current_costs, next_costs, edit_costs
                )
            ).letter == "I":
                yield edit
                state = edit.state
            yield edit
            state = edit.state
    while suffix_costs is None and end_costs[state]:
        yield (edit := _insertion_edit(state, edit_costs))
        state = edit.state


def final_costs(edit_costs: EditCosts) -> Costs:
    """Return the remaining costs after the last turn."""
    return _with_insertions(
        [0 if state in (START, AFTER_ASSISTANT) else math.inf for state in STATES],
        edit_costs,
    )


def costs_before(turns: str, suffix_costs: Costs, edit_costs: EditCosts) -> Costs:
    return reduce(
        lambda costs, turn: _step_back(turn, costs, edit_costs),
        reversed(turns),
        suffix_costs,
    )


def transfer_costs(turns: str, edit_costs: EditCosts) -> list[Costs]:
    """Return the minimum cost of consuming ``turns``, indexed by end state and then by start state."""
    costs_by_target = (
        tuple(0 if state == target else math.inf for state in STATES)
        for target in STATES
    )
    return [costs_before(turns, end_costs, edit_costs) for end_costs in costs_by_target]


def _first_optimal_edit(
    turn: str,
    state: int,
    current_costs: Costs,
    next_costs: Costs,
    edit_costs: EditCosts,
) -> Edit:
    candidates = [
        (_insertion_edit(state, edit_costs), current_costs),
        *((edit, next_costs) for edit in _consuming_edits(turn, state, edit_costs)),
    ]
    return min(
        edit
        for edit, remaining in candidates
        if edit.cost + remaining[edit.state] == current_costs[state]
    )


def _step_back(turn: str, next_costs: Costs, edit_costs: EditCosts) -> Costs:
    base_costs = [
        min(
            edit.cost + next_costs[edit.state]
            for edit in _consuming_edits(turn, state, edit_costs)
        )
        for state in STATES
    ]
    return _with_insertions(base_costs, edit_costs)


def _with_insertions(base_costs: Sequence[float], edit_costs: EditCosts) -> Costs:
    """Return the costs when turns may be inserted first. Two insertions cover every state that insertions can reach."""
    costs = list(base_costs)
    for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
        costs[state] = min(
            costs[state],
            edit_costs.insert + costs[TRANSITIONS[state][EXPECTED_ROLE[state][0]]],
        )
    return tuple(costs)


def _insertion_edit(state: int, edit_costs: EditCosts) -> Edit:
    return Edit(
        "I",
        edit_costs.insert,
        TRANSITIONS[state][EXPECTED_ROLE[state][0]],
        EXPECTED_ROLE[state],
    )


def _consuming_edits(turn: str, state: int, edit_costs: EditCosts) -> Iterator[Edit]:
    """Yield the edits that consume a turn."""
    yield Edit("D", edit_costs.delete, state)
    if turn != MUST_GO:
        penalty = edit_costs.truncated * turn.isupper()
        if turn.lower() in TRANSITIONS[state]:
            yield Edit("K", penalty, TRANSITIONS[state][turn.lower()])
        yield Edit(
            "R",
            edit_costs.rerole + penalty,
            TRANSITIONS[state][EXPECTED_ROLE[state][0]],
            EXPECTED_ROLE[state],
        )
