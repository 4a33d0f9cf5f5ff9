"""A weighted finite-state grammar of abusive clauses, composed from five small transducers.

The input is a clause encoded as a sequence of word classes. The insult and threat transducers nondeterministically
tag one word as the focus of the abuse; the target, negation and reported-speech transducers scale its weight by
context. Weights multiply along a path, and a clause's weight is the sum over all accepting paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce


class Symbol(IntEnum):
    """The transducer alphabet: word classes plus the two focus tags, ``SLUR`` and ``MENACE``."""

    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    SLUR = 7
    MENACE = 8


# Seed words for each class in English, French, German and Spanish. A trailing * matches any suffix.
CLASS_WORDS = {
    Symbol.INSULT: """
        asshole* bastard* bitch* coward cretin* disgusting dumb fool idiot* imbecil* jerk loser* moron* pathetic
        scum* stupid worthless
        abruti* connard* crétin* imbécil* ordure salaud*
        arschloch dummkopf trottel* vollidiot
        cabrón estúpid* gilipollas pendejo*
    """,
    Symbol.VIOLENCE: """
        beat burn destroy hang hurt kill murder punch shoot stab strangle
        crever frapper tuer
        erschießen töten umbringen
        golpear matar matarte
    """,
    Symbol.INTENT: "deserve going gonna hope ll must shall should want will vais allons werde werden voy vamos",
    Symbol.TARGET: "you your yourself he him she her they them tu te toi vous dich dir euch tú eres usted",
    Symbol.NEGATION: "not no never nobody nor hardly pas jamais nicht nie kein keine nunca",
    Symbol.REPORT: """
        accused called claimed claims quoted reported said says shouted told wrote
        dit traité
        nannte sagte schrieb
        dijo llamó
    """,
}

# Context multipliers for the focus weight, and context window sizes in words.
NO_INTENT_WEIGHT = 0.3
TARGETED_WEIGHT = 2.0
UNTARGETED_WEIGHTS = {Symbol.SLUR: 1.0, Symbol.MENACE: 0.02}
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.15
WORDS_BEFORE, WORDS_AFTER = 4, 2

_FOCUS_SYMBOLS = (Symbol.SLUR, Symbol.MENACE)
_DONE_STATE = "done"

State = Hashable
Arc = tuple[Symbol, float, State]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with start state 0. ``arcs[state][symbol]`` lists (output, weight, next state) tuples."""

    arcs: list[list[list[Arc]]]
    final_weights: list[float]

    @classmethod
    def explore(
        cls,
        start: State,
        transition: Callable[[State, Symbol], Iterable[Arc]],
        final_weight: Callable[[State], float],
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start`` via ``transition``."""
        states, arcs = [start], []

        def get_or_add_state(state: State) -> int:
            if state not in states:
                states.append(state)
            return states.index(state)

        for state in states:
            arcs.append(
                [
                    [
                        (output, weight, get_or_add_state(next_state))
                        for output, weight, next_state in transition(state, symbol)
                    ]
                    for symbol in Symbol
                ]
            )
        return cls(arcs, [float(final_weight(state)) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: State, symbol: Symbol) -> Iterator[Arc]:
            for intermediate, weight, next_state in self.arcs[state[0]][symbol]:
                for output, other_weight, other_next_state in other.arcs[state[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (next_state, other_next_state)

        return self.explore(
            (0, 0),
            transition,
            lambda state: self.final_weights[state[0]] * other.final_weights[state[1]],
        )

    def weigh(self, symbols: Iterable[int], word_weights: Iterable[float]) -> float:
        """Sum the weights of a clause's accepting paths, each scaled by the lexical weight of its focus word."""
        forward_weights = {0: 1.0}
        for symbol, word_weight in zip(symbols, word_weights):
            next_weights = defaultdict(float)
            for state, state_weight in forward_weights.items():
                for output, weight, next_state in self.arcs[state][symbol]:
                    next_weights[next_state] += (
                        state_weight
                        * weight
                        * (word_weight if output in _FOCUS_SYMBOLS else 1.0)
                    )
            forward_weights = next_weights
        return sum(
            state_weight * self.final_weights[state]
            for state, state_weight in forward_weights.items()
        )


def _update_trigger_scope(remaining: int, symbol: Symbol, trigger: Symbol) -> int:
    """Return the number of words remaining in the scope of the most recent trigger."""
    return WORDS_BEFORE if symbol == trigger else max(remaining - 1, 0)


def _build_insult_transducer() -> Transducer:
    """Build a transducer that optionally tags one insult as the focus."""

    def transition(has_focus: State, symbol: Symbol) -> Iterator[Arc]:
        yield symbol, 1.0, has_focus
        if symbol == Symbol.INSULT and not has_focus:
            yield Symbol.SLUR, 1.0, True

    return Transducer.explore(False, transition, lambda _: 1.0)


def _build_threat_transducer() -> Transducer:
    """Build a transducer that tags one violent word unless an insult is tagged. "will kill" scores above "kill"."""

    def transition(intent_scope: State, symbol: Symbol) -> Iterator[Arc]:
        if intent_scope == _DONE_STATE:
            if symbol != Symbol.SLUR:
                yield symbol, 1.0, _DONE_STATE
            return
        yield symbol, 1.0, (
            _DONE_STATE
            if symbol == Symbol.SLUR
            else _update_trigger_scope(intent_scope, symbol, Symbol.INTENT)
        )
        if symbol == Symbol.VIOLENCE:
            yield Symbol.MENACE, 1.0 if intent_scope else NO_INTENT_WEIGHT, _DONE_STATE

    return Transducer.explore(0, transition, lambda state: state == _DONE_STATE)


def _build_target_transducer() -> Transducer:
    """Build a transducer that weights the focus by whether a person is mentioned nearby ("kill you" vs. "kill a process")."""

    def transition(state: State, symbol: Symbol) -> Iterator[Arc]:
        focus, remaining = state
        if focus == _DONE_STATE:
            yield symbol, 1.0, state
        elif focus is None and symbol not in _FOCUS_SYMBOLS:
            yield symbol, 1.0, (
                None,
                _update_trigger_scope(remaining, symbol, Symbol.TARGET),
            )
        elif focus is None:
            yield (
                (symbol, TARGETED_WEIGHT, (_DONE_STATE, 0))
                if remaining
                else (symbol, 1.0, (symbol, WORDS_AFTER))
            )
        elif symbol == Symbol.TARGET:
            yield symbol, TARGETED_WEIGHT, (_DONE_STATE, 0)
        else:
            yield (
                (symbol, 1.0, (focus, remaining - 1))
                if remaining > 1
                else (symbol, UNTARGETED_WEIGHTS[focus], (_DONE_STATE, 0))
            )

    return Transducer.explore(
        (None, 0), transition, lambda state: UNTARGETED_WEIGHTS.get(state[0], 1.0)
    )


def _build_negation_transducer() -> Transducer:
    """Build a transducer that downweights a focus shortly after a negation, as in "you are not an idiot"."""

    def transition(remaining: State, symbol: Symbol) -> Iterator[Arc]:
        yield symbol, (
            NEGATION_WEIGHT if remaining and symbol in _FOCUS_SYMBOLS else 1.0
        ), _update_trigger_scope(remaining, symbol, Symbol.NEGATION)

    return Transducer.explore(0, transition, lambda _: 1.0)


def _build_reported_speech_transducer() -> Transducer:
    """Build a transducer that downweights a focus anywhere after a reporting verb, as in "he called her an idiot"."""

    def transition(is_reported: State, symbol: Symbol) -> Iterator[Arc]:
        yield symbol, (
            REPORTED_SPEECH_WEIGHT if is_reported and symbol in _FOCUS_SYMBOLS else 1.0
        ), is_reported or symbol == Symbol.REPORT

    return Transducer.explore(False, transition, lambda _: 1.0)


def build_abuse_grammar() -> Transducer:
    return reduce(
        Transducer.compose,
        [
            _build_insult_transducer(),
            _build_threat_transducer(),
            _build_target_transducer(),
            _build_negation_transducer(),
            _build_reported_speech_transducer(),
        ],
    )
