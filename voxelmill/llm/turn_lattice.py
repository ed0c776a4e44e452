"""Edit lattice for repairing a conversation's turn order, with one layer per turn.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs.
The lattice uses only the conversation's *shape*, one symbol per turn: ``s``, ``u`` or ``a`` for the role's initial,
``o`` for any other role, uppercase if the text is truncated, and ``x`` for a forced deletion. ``$`` marks the end.
"""

from dataclasses import astuple, dataclass

from voxelmill.llm.auction import Arc, Layer, collapse_layers, shortest_path

MUST_GO, END = "x", "$"

# OUTSIDE is both the initial and the final state of a conversation.
OUTSIDE, _BRIEFED, _ASKED, _ANSWERED = _STATES = range(4)
_SYMBOLS = "suaoSUAO" + MUST_GO + END


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus a penalty for retaining a ``truncated`` turn. Keeping a turn otherwise costs 0."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class TurnLattice:
    """Lattice whose arcs are zero or more Inserts, then one Keep, Rerole or Delete, labelled with their initials."""

    def __init__(self, costs: EditCosts):
        if (
            not all(isinstance(cost, int) and cost >= 0 for cost in astuple(costs))
            or costs.insert == 0
        ):
            raise ValueError(
                "costs must be whole numbers from 0, and inserting cannot be free"
            )
        self.costs = costs
        self._layers = {
            symbol: [self._arcs(symbol, state) for state in _STATES]
            for symbol in _SYMBOLS
        }

    def edits(
        self, shape: str, start: int, goal: int
    ) -> tuple[int, list[tuple[str, int | None, str | None]]]:
        """Return the minimum cost and its edits as (operation initial, turn index, new role) tuples."""
        path = shortest_path([self._layers[symbol] for symbol in shape], start, goal)
        steps = []
        state = start
        for turn_index, arc in enumerate(path):
            for edit in arc.label:
                role, state = _next_turn(state)
                steps.append(
                    (
                        edit,
                        None if edit == "I" else turn_index,
                        role if edit in "IR" else None,
                    )
                )
            state = arc.head
        return sum(arc.cost for arc in path), steps

    def crossing(self, shape: str) -> Layer:
        """Return the minimum-cost paths through a conversation segment between all pairs of states."""
        return collapse_layers([self._layers[symbol] for symbol in shape])

    def _arcs(self, symbol: str, state: int) -> list[Arc]:
        """Return the cheapest arc to each state, sorted by label. A third Insert would only add a cycle."""
        candidates = []
        for inserts in ("", "I", "II"):
            insert_cost = len(inserts) * self.costs.insert
            candidates += [
                Arc(head, insert_cost + cost, inserts + edit)
                for head, cost, edit in self._moves(symbol, state)
            ]
            _, state = _next_turn(state)
        best = {
            arc.head: arc
            for arc in sorted(
                candidates, key=lambda arc: (arc.cost, arc.label), reverse=True
            )
        }
        return sorted(best.values(), key=lambda arc: arc.label)

    def _moves(self, symbol: str, state: int) -> list[Arc]:
        if symbol == END:
            return [Arc(OUTSIDE, 0)] if state in (OUTSIDE, _ANSWERED) else []
        transitions = [Arc(state, self.costs.delete, "D")]
        if symbol != MUST_GO:
            (role, next_state), penalty = (
                _next_turn(state),
                self.costs.truncated * symbol.isupper(),
            )
            transitions.append(Arc(next_state, self.costs.rerole + penalty, "R"))
            if symbol.lower() == role[0]:
                transitions.append(Arc(next_state, penalty, "K"))
            elif symbol.lower() == "s" and state == OUTSIDE:
                transitions.append(Arc(_BRIEFED, penalty, "K"))
        return transitions


def _next_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return ("assistant", _ANSWERED) if state == _ASKED else ("user", _ASKED)
