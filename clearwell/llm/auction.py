"""Compute shortest paths with the auction algorithm (Bertsekas, 1991).

Every node has a price, which never exceeds the cost of any outgoing arc plus the price at that
arc's head. The algorithm maintains a single path from the origin. If its last node has a *tight*
arc, one whose cost equals the price difference, the path is extended along it. Otherwise, the
node's price is raised and the path is contracted. Once the path reaches a target, its prices have
converged to the shortest distances.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge to ``head``. Ties between equal-cost paths are broken by smallest label."""

    label: str
    cost: int
    head: int


class Auction:
    """Shortest-path solver over the adjacency list ``arcs``. Targets have no outgoing arcs.

    ``prices`` can be any feasible initial prices; a target's price is its terminal cost.
    Every cycle must have positive cost, and every node must have a path to a target.
    """

    def __init__(self, arcs: Sequence[Sequence[Arc]], prices: Sequence[int]) -> None:
        self.prices = list(prices)
        self._arcs = arcs
        self._converged = {
            node for node, outgoing_arcs in enumerate(arcs) if not outgoing_arcs
        }

    def converge(self, origin: int) -> int:
        """Run the auction from ``origin`` and return its distance, reusing earlier runs' prices."""
        path, prices = [origin], self.prices
        while (node := path[-1]) not in self._converged:
            bids = [
                (cost + prices[head], label, head)
                for label, cost, head in self._arcs[node]
            ]
            best_bid, _, head = min(bids)
            if best_bid == prices[node]:
                path.append(head)
                continue
            prices[node] = best_bid
            if len(path) > 1:
                path.pop()
        self._converged.update(path)
        return prices[origin]

    def trace(self, node: int) -> Iterator[Arc]:
        """Yield the tight arcs from a converged node to a target, preferring the smallest label."""
        while outgoing_arcs := self._arcs[node]:
            price = self.prices[node]
            next_arc = min(
                arc
                for arc in outgoing_arcs
                if arc.cost + self.prices[arc.head] == price
            )
            yield next_arc
            node = next_arc.head
