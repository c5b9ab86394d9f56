"""Sequential weighted finite-state transducers and their composition (Mohri, 1997).

Each transition reads one symbol and writes one symbol. Weights are multiplied along a path.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import reduce
from typing import NamedTuple

Rule = Callable[[Hashable, int], tuple[Hashable, int, float]]


class Arc(NamedTuple):
    state: int
    output: int
    weight: float


# ``transducer[state][symbol]`` is the arc to take. State 0 is the start, and every state is final.
Transducer = list[list[Arc]]


def build_transducer(rule: Rule, start_state: Hashable, n_symbols: int) -> Transducer:
    """Build the transition table for all states reachable from ``start_state``.

    ``rule(state, symbol)`` returns ``(next_state, output, weight)``.
    """
    state_ids = {start_state: 0}
    states = [start_state]
    table = []
    while len(table) < len(states):
        arcs = []
        for symbol in range(n_symbols):
            next_state, output, weight = rule(states[len(table)], symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs.append(Arc(state_ids[next_state], output, weight))
        table.append(arcs)
    return table


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers left to right, so that each reads the output of the previous one."""
    return reduce(_compose_pair, transducers)


def _compose_pair(first: Transducer, second: Transducer) -> Transducer:
    def composed_rule(
        states: tuple[int, int], symbol: int
    ) -> tuple[Hashable, int, float]:
        first_arc = first[states[0]][symbol]
        second_arc = second[states[1]][first_arc.output]
        return (
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight * second_arc.weight,
        )

    return build_transducer(composed_rule, (0, 0), len(first[0]))
