"""A weighted finite-state grammar for detecting abusive clauses.

A cascade of five transducers processes the word classes of a clause. Each rewrites or reweights
the previous one's output, and composing them applies all five in a single pass. Weights are
multiplicative.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce

PLAIN, SLUR, HARM, TARGET, INTENSIFIER, NEGATION, REPORTING, QUOTE = range(8)
INSULT, AIMED_INSULT, THREAT = range(8, 11)

SYMBOLS = range(11)
MATCH_KINDS = {INSULT: "insult", AIMED_INSULT: "aimed_insult", THREAT: "threat"}

# English lexicon for each word class. Insults in other languages are learned from labeled data.
WORD_CLASSES = {
    SLUR: (
        "asshole bastard bitch clown creep cretin disgusting dumb dumbass fool garbage idiot "
        "idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash "
        "useless worthless"
    ),
    HARM: "beat choke destroy hurt kill murder punch shoot slap stab strangle",
    TARGET: "him them you you're you'll your yours yourself yourselves",
    INTENSIFIER: "absolute absolutely bloody complete completely fucking total totally utter",
    NEGATION: "ain't aren't can't don't isn't never no nobody not wasn't weren't won't wouldn't",
    REPORTING: "alleged called claimed claims quoted reported said says shouted told wrote yelled",
    QUOTE: '"',
}

TARGET_SCOPE, HARM_SCOPE, NEGATION_SCOPE = 5, 3, 4
INTENSIFIED = 1.5
AIMED = 2.0
THREATENED = 3.0
NEGATED = 0.1
REPORTED = 0.2

Arc = tuple[Hashable, int, float]


class Transducer:
    """Deterministic transducer that maps (state, symbol) to (next state, output, weight)."""

    def __init__(self, start: Hashable, transition_fn: Callable[[Hashable, int], Arc]):
        """Build the transition table for all states reachable from `start`."""
        states = [start]
        state_ids = {start: 0}
        self.arcs = []
        for state in states:
            self.arcs.append([])
            for symbol in SYMBOLS:
                next_state, output, weight = transition_fn(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self.arcs[-1].append((state_ids[next_state], output, weight))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composed transducer that feeds this one's output into `other`."""

        def composed_transition(state: tuple[int, int], symbol: int) -> Arc:
            left_state, left_output, left_weight = self.arcs[state[0]][symbol]
            right_state, output, right_weight = other.arcs[state[1]][left_output]
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer((0, 0), composed_transition)

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight


def build_cascade() -> list[Transducer]:
    return [
        Transducer(False, _insult_transition),
        Transducer(0, _threat_transition),
        Transducer(0, _target_transition),
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
    ]


def build_abuse_grammar() -> Transducer:
    return reduce(Transducer.compose, build_cascade())


def _insult_transition(intensified: bool, symbol: int) -> Arc:
    if symbol == SLUR:
        return False, INSULT, INTENSIFIED if intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(scope: int, symbol: int) -> Arc:
    """Emit a threat only when a harm verb is followed by a personal target within its scope."""
    if symbol == TARGET and scope:
        return 0, THREAT, THREATENED
    return HARM_SCOPE if symbol == HARM else max(scope - 1, 0), symbol, 1.0


def _target_transition(scope: int, symbol: int) -> Arc:
    if symbol == INSULT and scope:
        return scope, AIMED_INSULT, AIMED
    return (
        TARGET_SCOPE if symbol in (TARGET, THREAT) else max(scope - 1, 0),
        symbol,
        1.0,
    )


def _negation_transition(scope: int, symbol: int) -> Arc:
    weight = NEGATED if symbol in MATCH_KINDS and scope else 1.0
    return NEGATION_SCOPE if symbol == NEGATION else max(scope - 1, 0), symbol, weight


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Down-weight matches in quotes or after a reporting verb, as they are not the author's own."""
    is_reported, is_quoted = state
    weight = REPORTED if symbol in MATCH_KINDS and (is_reported or is_quoted) else 1.0
    return (
        (is_reported or symbol == REPORTING, is_quoted != (symbol == QUOTE)),
        symbol,
        weight,
    )
