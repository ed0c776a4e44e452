"""Shortest paths through a layered lattice using the auction algorithm (Bertsekas 1991).

Each node's price is a lower bound on its distance to the goal. The algorithm maintains a single path from the start.
If the last node's price is below its best bid (arc cost plus the price at the arc's head), the price is raised to that
bid and the path *contracts*. Otherwise the path *extends* along that arc. Once it reaches the goal, the prices solve
the dual problem, and every shortest path consists of *tight* arcs, whose cost equals their endpoints' price difference.
"""

from collections.abc import Sequence
from itertools import chain
from math import inf
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition to state ``head`` in the next layer."""

    head: int
    cost: int
    label: str = ""


# The outgoing arcs of each state, in tie-breaking order.
Layer = Sequence[Sequence[Arc]]
Prices = list[list[float]]


def shortest_path(layers: Sequence[Layer], start: int, goal: int) -> list[Arc] | None:
    """Return the shortest path as one arc per layer, or None if there is no path. Ties are broken by arc order."""
    prices = initial_prices(layers, goal)
    return (
        tight_path(layers, prices, start)
        if run_auction(layers, prices, start)
        else None
    )


def collapse_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse layers into one whose arcs carry each ``shortest_path`` cost, preserving tie-breaking order."""
    states = range(len(layers[0]))
    arcs_by_start = [[] for _ in states]
    for goal in states:
        # Prices remain valid for the same goal, so reuse them across start states.
        prices = initial_prices(layers, goal)
        for start in states:
            if run_auction(layers, prices, start):
                path = tight_path(layers, prices, start)
                tails = [start, *(arc.head for arc in path)]
                arc_indices = [
                    layer[tail].index(arc)
                    for layer, tail, arc in zip(layers, tails, path)
                ]
                arcs_by_start[start].append((arc_indices, Arc(goal, prices[0][start])))
    return [[arc for _, arc in sorted(keyed_arcs)] for keyed_arcs in arcs_by_start]


def initial_prices(layers: Sequence[Layer], goal: int) -> Prices:
    """Sum the minimum feasible arc costs of the remaining layers. Nodes that cannot reach the goal get infinity."""
    prices, lower_bound = [
        [0 if state == goal else inf for state in range(len(layers[0]))]
    ], 0
    for layer in reversed(layers):
        costs = [
            [arc.cost for arc in arcs if prices[-1][arc.head] < inf] for arcs in layer
        ]
        lower_bound += min(chain(*costs), default=0)
        prices.append(
            [lower_bound if feasible_costs else inf for feasible_costs in costs]
        )
    return prices[::-1]


def run_auction(layers: Sequence[Layer], prices: Prices, start: int) -> bool:
    """Raise ``prices`` in place until tight arcs connect the start to the goal. Return False if there is no path."""
    path = [start]
    while len(path) <= len(layers) and prices[0][start] < inf:
        depth, state = len(path) - 1, path[-1]
        next_prices = prices[depth + 1]
        best_bid = inf
        best_head = None
        for head, cost, _ in layers[depth][state]:
            if cost + next_prices[head] < best_bid:
                best_bid = cost + next_prices[head]
                best_head = head
        if prices[depth][state] == best_bid:
            path.append(best_head)
        else:
            prices[depth][state] = best_bid
            if depth:
                path.pop()
    return len(path) > len(layers)


def tight_path(layers: Sequence[Layer], prices: Prices, state: int) -> list[Arc]:
    """Follow the first tight arc of each node. The auction breaks ties the same way, so none is a dead end."""
    path = []
    for layer, layer_prices, next_prices in zip(layers, prices, prices[1:]):
        path.append(
            next(
                arc
                for arc in layer[state]
                if layer_prices[state] == arc.cost + next_prices[arc.head]
            )
        )
        state = path[-1].head
    return path
