"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``.

Each lattice node is a (rows consumed, grammar state) pair, and each arc is an edit. Node prices
(the cost to reach the end) are computed backwards in short segments: the converged prices at the
start of one segment become the terminal prices of the previous one. This keeps the auction
algorithm's runtime linear in conversation length and lets equivalent segments share a cached result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from clearwell.llm.auction import Arc, Auction

DELETE, INSERT, KEEP, REROLE = "DIKR"
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Each row has a one-letter role code: its role's initial or one of these. Uppercase means truncated.
OTHER_ROLE, MUST_GO = "ox"

_KEEP_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ROLE_BY_STATE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}

_SEGMENT_ROWS = 12
_SEGMENT_CACHE_SIZE = 1 << 14


class EditCosts(NamedTuple):
    """The cost of each edit. Keeping a row is free, but retaining a truncated row adds a penalty."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    @property
    def widest_gap(self) -> int:
        """An upper bound on the price difference between two states at the same row."""
        return self.delete + 4 * self.insert


class EditStep(NamedTuple):
    """A single edit and the ``role`` it assigns, if any."""

    edit: str
    cost: int
    role: str | None


class EditPath(NamedTuple):
    """The minimum-cost ``steps`` from a start state, and the resulting end state."""

    price: int
    steps: tuple[EditStep, ...]
    exit: int


class RepairLattice:
    """Finds minimum-cost edit paths for a sequence of role codes."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._stretch = lru_cache(_SEGMENT_CACHE_SIZE)(self._run_auction)
        insert_user, insert_assistant = (
            EditStep(INSERT, costs.insert, role) for role in _ROLE_BY_STATE.values()
        )
        self._endings = [(), (insert_user, insert_assistant), (insert_assistant,), ()]

    def routes(
        self, role_codes: str, terminal_prices: Sequence[int] | None = None
    ) -> list[EditPath]:
        """Return the minimum-cost path from each state, breaking ties by ASCII order of the edits.

        ``terminal_prices`` gives each state's price after the last row. If omitted, the
        conversation ends there and the paths include the insertions needed to complete it.
        """
        prices = terminal_prices or [
            self._costs.insert * len(ending) for ending in self._endings
        ]
        segments = []
        for start in reversed(range(0, len(role_codes), _SEGMENT_ROWS)):
            min_price = min(prices)
            relative_prices = tuple(price - min_price for price in prices)
            segments.append(
                self._stretch(
                    role_codes[start : start + _SEGMENT_ROWS], relative_prices
                )
            )
            prices = [path.price + min_price for path in segments[-1]]

        def build_path(price: int, state: int) -> EditPath:
            steps = []
            for segment in reversed(segments):
                steps += segment[state].steps
                state = segment[state].exit
            return EditPath(
                price,
                (*steps, *(() if terminal_prices else self._endings[state])),
                state,
            )

        return list(map(build_path, prices, STATES))

    def crossing_costs(self, role_codes: str) -> list[list[int]]:
        """Return the transition cost matrix, indexed by end state and then start state.

        Costs too high to be optimal for any subsequent rows are capped at a value that still
        cannot affect the result. This gives unreachable states a finite cost.
        """
        end_penalties = (
            [(state != end) * self._costs.widest_gap for state in STATES]
            for end in STATES
        )
        return [
            [path.price for path in self.routes(role_codes, prices)]
            for prices in end_penalties
        ]

    def _run_auction(
        self, role_codes: str, terminal_prices: tuple[int, ...]
    ) -> list[EditPath]:
        num_states = len(STATES)
        arcs = [
            self._arcs(role_code, state, row * num_states)
            for row, role_code in enumerate(role_codes)
            for state in STATES
        ]
        auction = Auction(
            [*arcs, *[()] * num_states], [0] * len(arcs) + list(terminal_prices)
        )

        def to_edit_step(arc: Arc) -> EditStep:
            assigns_role = arc.label in (INSERT, REROLE)
            return EditStep(
                arc.label,
                arc.cost,
                _ROLE_BY_STATE[arc.head % num_states] if assigns_role else None,
            )

        edit_paths = []
        for state in STATES:
            price = auction.converge(state)
            path = list(auction.trace(state))
            edit_paths.append(
                EditPath(
                    price, tuple(map(to_edit_step, path)), path[-1].head % num_states
                )
            )
        return edit_paths

    def _arcs(self, role_code: str, state: int, layer: int) -> list[Arc]:
        costs = self._costs
        next_layer = layer + len(STATES)
        expected_state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
        arcs = [
            Arc(DELETE, costs.delete, next_layer + state),
            Arc(INSERT, costs.insert, layer + expected_state),
        ]
        if role_code != MUST_GO:
            penalty = costs.truncated * role_code.isupper()
            arcs.append(
                Arc(REROLE, costs.rerole + penalty, next_layer + expected_state)
            )
            if keep_state := _KEEP_TRANSITIONS.get((state, role_code.lower())):
                arcs.append(Arc(KEEP, penalty, next_layer + keep_state))
        return arcs
