"""A weighted finite-state grammar for abusive clauses, composed from five small transducers.

The input is a clause encoded as word classes. Weights multiply along the cascade, so the composed transducer's weight
for a word measures how strongly it completes an insult or a threat, accounting for the target, negation and reported
speech.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

# The word classes, followed by two internal symbols that are only emitted by transducers.
SYMBOLS = range(11)
(
    OTHER,
    BREAK,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    CONTRAST,
    AIMED_INSULT,
    MATCH,
) = SYMBOLS

# Scope of each cue, as the number of following words it applies to.
NEGATION_REACH = 4
TARGET_REACH = 5
INTENT_REACH = 3
VIOLENCE_REACH = 2

NEGATED_WEIGHT = 0.02
REPORTED_WEIGHT = 0.1
AIMED_WEIGHT = 3.0
THREAT_WEIGHT = 6.0

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer, where ``arcs[state][symbol]`` is ``(next_state, output, weight)``."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def explore(
        cls, start_state: Hashable, transition: Callable[[Hashable, int], Arc]
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``start_state``, which becomes state 0."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            state_arcs = []
            for next_state, output, weight in (
                transition(state, symbol) for symbol in SYMBOLS
            ):
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                state_arcs.append((state_ids[next_state], output, weight))
            arcs.append(tuple(state_arcs))
        return cls(tuple(arcs))

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composed transducer that applies ``other`` to the output of this one."""

        def transition(state: tuple[int, int], symbol: int) -> Arc:
            next_state, intermediate_symbol, weight = self.arcs[state[0]][symbol]
            other_next_state, output, other_weight = other.arcs[state[1]][
                intermediate_symbol
            ]
            return (next_state, other_next_state), output, weight * other_weight

        return self.explore((0, 0), transition)

    def weigh(self, symbols: Iterable[int], strengths: Iterable[float]) -> float:
        """Score a clause by summing the arc weight times the word strength over all matches."""
        state, total = 0, 0.0
        for symbol, strength in zip(symbols, strengths):
            state, output, weight = self.arcs[state][symbol]
            if output == MATCH:
                total += weight * strength
        return total


def build_abuse_grammar() -> Transducer:
    stages = [
        (0, _target),
        (0, _insult_transition),
        ((OTHER, 0), _threat_transition),
        (0, _negation_transition),
        (False, _reported_speech_transition),
    ]
    return reduce(
        Transducer.then,
        (
            Transducer.explore(start_state, transition)
            for start_state, transition in stages
        ),
    )


def _target(reach: int, symbol: int) -> Arc:
    """Mark an insult as targeted if it closely follows a second-person word, as in "you are such an idiot"."""
    output = AIMED_INSULT if symbol == INSULT and reach else symbol
    return TARGET_REACH if symbol == TARGET else max(reach - 1, 0), output, 1.0


def _insult_transition(state: int, symbol: int) -> Arc:
    if symbol in (INSULT, AIMED_INSULT):
        return state, MATCH, AIMED_WEIGHT if symbol == AIMED_INSULT else 1.0
    return state, symbol, 1.0


def _threat_transition(state: tuple[int, int], symbol: int) -> Arc:
    """Match intent, violence and a target in close sequence: "I will hurt you", but not "kill the process"."""
    last_cue, reach = state
    if symbol == INTENT:
        return (INTENT, INTENT_REACH), symbol, 1.0
    if symbol == VIOLENCE and last_cue != OTHER:
        return (VIOLENCE, VIOLENCE_REACH), symbol, 1.0
    if symbol == TARGET and last_cue == VIOLENCE:
        return (OTHER, 0), MATCH, THREAT_WEIGHT
    return (last_cue, reach - 1) if reach > 1 else (OTHER, 0), symbol, 1.0


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Down-weight matches shortly after a negation. A contrast word such as "but" ends the negation scope."""
    next_state = (
        NEGATION_REACH
        if symbol == NEGATION
        else 0 if symbol == CONTRAST else max(reach - 1, 0)
    )
    return next_state, symbol, NEGATED_WEIGHT if symbol == MATCH and reach else 1.0


def _reported_speech_transition(is_reported: bool, symbol: int) -> Arc:
    """Down-weight matches after a reporting verb, until the clause ends or a contrast word such as "but" occurs."""
    next_state = symbol == REPORT or (is_reported and symbol != CONTRAST)
    return (
        next_state,
        symbol,
        REPORTED_WEIGHT if symbol == MATCH and is_reported else 1.0,
    )
