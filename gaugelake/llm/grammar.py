"""A weighted finite-state grammar for classifying abusive clauses.

Five small transducers rewrite a clause's word tags in turn. The first four detect insults, threats,
negation and reported speech; the last links an attack to a target and emits the clause label. They
are composed into a single transducer, and weights are multiplied along its path.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce


class Tag(IntEnum):
    """Word classes, followed by the symbols that only transducers emit."""

    OTHER, SLUR, EPITHET, VIOLENCE, INTENT, TARGET, OWNER, SPEAKER, LINK = range(9)
    ARTICLE, NEGATION, REPORT, INTENSIFIER, PAUSE, END = range(9, 15)
    DENIED, QUOTED, INSULT, MENACE, AIMED_INSULT, THREAT = range(15, 21)


CLAUSE_LABELS = (Tag.INSULT, Tag.AIMED_INSULT, Tag.THREAT, Tag.DENIED, Tag.QUOTED)
ATTACK_TAGS = (Tag.INSULT, Tag.MENACE)

# Common words for each tag: English first, then a few in German, French and Spanish.
# Epithets also have a harmless sense. A linking word attaches one to a person, a definite article to a thing.
VOCABULARY = {
    Tag.SLUR: """asshole assholes bastard bitch coward cretin disgusting dumb idiot idiotic idiots imbecile liar loser
        losers moron morons pathetic scumbag stupid ugly worthless
        arschloch dummkopf vollidiot abruti connard crétin imbécile estúpido idiota imbécil""",
    Tag.EPITHET: "clown clowns creep filth fool fools freak garbage jerk pig rat scum trash schwein ordure basura",
    Tag.VIOLENCE: "beat burn destroy hurt kill murder punch shoot stab strangle töten umbringen frapper tuer matar",
    Tag.INTENT: "going gonna ll shall should wanna want will werde werden allons vais vamos voy",
    Tag.TARGET: "he him she them they u you yourself dich dir du euch te toi tu vous eres usted",
    Tag.OWNER: "her his their your dein deine ton votre",
    Tag.SPEAKER: "i we ich wir je nous yo",
    Tag.LINK: "a an are aren is isn like look of piece re s was were bist ein eine es êtes un una une",
    Tag.ARTICLE: "the das der la le",
    Tag.NEGATION: "cannot neither never no nobody nor not t kein keine nicht nie jamais pas nunca",
    Tag.REPORT: "according called claimed claims quoted reported said says shouted told wrote sagte dit dijo",
    Tag.INTENSIFIER: "absolute complete completely damn fucking really so such total totally utter very",
    Tag.END: "although but however aber mais pero",
}
# Number of following words in the scope of a negation or a statement of intent.
_SCOPE_LENGTH = 4

TransitionFn = Callable[[Hashable, Tag], tuple[Hashable, Tag, float]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer that starts in state 0. ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: list[list[tuple[int, Tag, float]]]

    @classmethod
    def of(cls, initial_state: Hashable, transition: TransitionFn) -> Transducer:
        """Build a transducer from the states reachable from ``initial_state``, numbered in discovery order."""
        state_ids = {initial_state: 0}
        states = [initial_state]
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in Tag:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return the transducer that feeds this one's output into ``other``."""

        def transition(
            state: tuple[int, int], symbol: Tag
        ) -> tuple[Hashable, Tag, float]:
            left_state, intermediate, left_weight = self.arcs[state[0]][symbol]
            right_state, output, right_weight = other.arcs[state[1]][intermediate]
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer.of((0, 0), transition)

    def read(self, clause: Iterable[int]) -> tuple[Tag, float]:
        """Run the transducer over a clause and return the final output and the path weight."""
        state, path_weight = 0, 1.0
        for symbol in (*clause, Tag.END):
            state, output, weight = self.arcs[state][symbol]
            path_weight *= weight
        return output, path_weight


def _insult_transition(
    state: tuple[str, str], tag: Tag
) -> tuple[tuple[str, str], Tag, float]:
    """Tag slurs as insults, and epithets too unless they refer to a thing.

    An epithet with an unknown subject gets half weight. The first insult after an intensifier gets extra weight.
    """
    emphasis, subject = state
    if tag == Tag.SLUR or tag == Tag.EPITHET and subject != "thing":
        is_ambiguous = tag == Tag.EPITHET and subject == "open"
        weight = (1.5 if emphasis == "raised" else 1.0) * (0.5 if is_ambiguous else 1.0)
        return (
            ("plain" if emphasis == "plain" else "spent", "person"),
            Tag.INSULT,
            weight,
        )
    emphasis = (
        emphasis
        if emphasis == "spent"
        else "raised" if tag == Tag.INTENSIFIER else "plain"
    )
    if tag not in (Tag.LINK, Tag.INTENSIFIER, Tag.NEGATION):
        subject = (
            "person"
            if tag == Tag.TARGET
            else "thing" if tag in (Tag.ARTICLE, Tag.OWNER) else "open"
        )
    return (emphasis, subject), tag, 1.0


def _threat_transition(scope: int, tag: Tag) -> tuple[int, Tag, float]:
    """Tag a violent verb as ``MENACE`` only if it is in the scope of an intent word."""
    if tag == Tag.VIOLENCE:
        return 0, Tag.MENACE if scope else Tag.OTHER, 1.0
    return (
        (_SCOPE_LENGTH if tag == Tag.INTENT else max(scope - (tag != Tag.PAUSE), 0)),
        tag,
        1.0,
    )


def _negation_transition(
    state: tuple[int, bool], tag: Tag
) -> tuple[tuple[int, bool], Tag, float]:
    """Tag an attack in the scope of a negation as ``DENIED``, along with any attacks listed after it.

    A double negation cancels out. A pause ends the scope, except within such a list, where a new target ends it.
    """
    scope, in_list = state
    if tag == Tag.NEGATION:
        return (_SCOPE_LENGTH if in_list or not scope else 0, False), tag, 1.0
    if tag in ATTACK_TAGS and scope:
        return (2, True), Tag.DENIED, 1.0
    if tag == Tag.PAUSE and in_list:
        return state, tag, 1.0
    scope_ended = scope <= 1 or tag == (Tag.TARGET if in_list else Tag.PAUSE)
    return ((0, False) if scope_ended else (scope - 1, in_list)), tag, 1.0


def _reported_speech_transition(state: str, tag: Tag) -> tuple[str, Tag, float]:
    """Tag attacks after a reporting verb as ``QUOTED``, unless the verb closely follows a first-person subject."""
    if state == "reporting" or tag == Tag.REPORT and state == "plain":
        return "reporting", Tag.QUOTED if tag in ATTACK_TAGS else tag, 1.0
    if tag == Tag.SPEAKER:
        return "speaker", tag, 1.0
    return (
        (
            "after speaker"
            if state == "speaker" and tag in (Tag.OTHER, Tag.INTENSIFIER)
            else "plain"
        ),
        tag,
        1.0,
    )


def _target_transition(
    state: tuple[bool, Tag], tag: Tag
) -> tuple[tuple[bool, Tag], Tag, float]:
    """Track a target and the most severe attack, in either order, and emit the label at the end of the clause."""
    has_target, attack = state
    if tag != Tag.END:
        most_severe = max(attack, tag) if Tag.DENIED <= tag <= Tag.MENACE else attack
        return (
            (has_target or tag in (Tag.TARGET, Tag.OWNER), most_severe),
            Tag.OTHER,
            1.0,
        )
    if attack == Tag.MENACE:
        return (False, Tag.OTHER), Tag.THREAT, 1.0 if has_target else 0.1
    return (
        (False, Tag.OTHER),
        Tag.AIMED_INSULT if has_target and attack == Tag.INSULT else attack,
        1.0,
    )


# Initial state and transition function of each transducer, in composition order.
CASCADE = (
    (("plain", "open"), _insult_transition),
    (0, _threat_transition),
    ((0, False), _negation_transition),
    ("plain", _reported_speech_transition),
    ((False, Tag.OTHER), _target_transition),
)


@cache
def clause_grammar() -> Transducer:
    """Return the composed transducer, which maps a clause to one of ``CLAUSE_LABELS`` or to ``OTHER``."""
    return reduce(
        Transducer.compose,
        (
            Transducer.of(initial_state, transition)
            for initial_state, transition in CASCADE
        ),
    )
