"""Weighted pattern grammar and seed lexicon for detecting abusive clauses.

The grammar is a composition of five transducers. Each path through a clause's tags selects one insult or threat
as the *hit* and is weighted by whether the hit expresses intent, has a target, is negated, or is reported speech.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from skyqueue.llm.transducers import Transition, Transducer

# Input tags for a clause's words and punctuation, and output tags emitted by the transducers.
WORD = "word"
INSULT = "insult"
THREAT = "threat"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
SPEAKER = "speaker"
URGING = "urging"
CONTRAST = "contrast"
QUOTE = "quote"
PAUSE = "pause"
ABUSE, MENACE, HIT = "abuse", "menace", "hit"
_TAGS = (
    WORD,
    INSULT,
    THREAT,
    TARGET,
    NEGATION,
    REPORT,
    SPEAKER,
    URGING,
    CONTRAST,
    QUOTE,
    PAUSE,
    ABUSE,
    MENACE,
    HIT,
)

# Common English, German, French and Spanish words by tag, with the confidence that each is abusive when targeted.
SEED_WORDS = (
    (
        INSULT,
        0.9,
        "asshole bastard bitch cretin dumbass idiot idiots imbecile loser losers moron morons scum scumbag",
    ),
    (
        INSULT,
        0.9,
        "abschaum arschloch dummkopf trottel abruti connard crétin imbécile gilipollas idiota imbécil",
    ),
    (
        INSULT,
        0.65,
        "clown coward creep disgusting dumb filth fool freak garbage jerk pathetic pig stupid trash ugly",
    ),
    (
        INSULT,
        0.65,
        "useless vermin worthless dumm widerlich débile minable stupide asqueroso basura estúpido",
    ),
    (
        THREAT,
        0.9,
        "behead hurt kill lynch murder punch shoot slaughter stab strangle torture",
    ),
    (
        THREAT,
        0.9,
        "erschießen erwürgen töten umbringen égorger étrangler tuer apuñalar matar mataré",
    ),
    (
        TARGET,
        1.0,
        "you your yours yourself yourselves him her them du dich dir euch tu te toi vous tú usted",
    ),
    (
        NEGATION,
        1.0,
        "no not never nobody neither nor hardly cannot nicht kein keine niemals ne pas jamais nunca",
    ),
    (
        REPORT,
        1.0,
        "said says wrote writes called calls claimed claims quoted reported according alleged",
    ),
    (
        REPORT,
        1.0,
        "sagte schrieb nannte laut dit écrit selon dijo escribió llamó según",
    ),
    (SPEAKER, 1.0, "i we ich wir je nous yo nosotros voy vamos"),
    (
        URGING,
        1.0,
        "go gonna let please should must ought geh sollte muss va faut devrait debería debe",
    ),
    (
        CONTRAST,
        1.0,
        "but only just merely aber sondern nur mais seulement pero sino solo",
    ),
)


@dataclass(frozen=True)
class GrammarWeights:
    """Multipliers for a hit's weight, and the maximum word gap between a hit and its target or negation."""

    untargeted_insult: float = 0.7
    untargeted_threat: float = 0.1
    unmeant_threat: float = 0.4
    negated: float = 0.15
    reported: float = 0.2
    target_gap: int = 4
    negation_gap: int = 2


def _build_insult_transducer() -> Transducer:
    """Build a transducer that optionally rewrites each ``INSULT`` tag to ``ABUSE``."""

    def transitions(state: int, tag: str) -> Iterator[Transition]:
        yield tag, state, 1.0
        if tag == INSULT:
            yield ABUSE, state, 1.0

    return Transducer.build(_TAGS, 0, transitions)


def _build_threat_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that optionally rewrites each ``THREAT`` tag to ``MENACE``.

    Threats without intent, such as the warning "smoking can kill you", are down-weighted. Intent is assumed after
    a ``SPEAKER`` or ``URGING`` word, and for imperatives: verbs at the start of the clause or after punctuation,
    with only ``TARGET`` and ``CONTRAST`` words in between.
    """

    def transitions(state: tuple[bool, bool], tag: str) -> Iterator[Transition]:
        has_intent, at_start = state
        next_state = has_intent or tag in (SPEAKER, URGING), tag in (PAUSE, QUOTE) or (
            at_start and tag in (TARGET, CONTRAST)
        )
        yield tag, next_state, 1.0
        if tag == THREAT:
            yield MENACE, next_state, 1.0 if any(state) else weights.unmeant_threat

    return Transducer.build(_TAGS, (False, True), transitions)


def _build_target_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that accepts exactly one ``ABUSE`` or ``MENACE`` tag and rewrites it to ``HIT``.

    The hit is down-weighted unless a target is within the window on either side. Each state holds the pending
    penalty (None before the hit) and the number of words remaining in the window.
    """
    penalties = {ABUSE: weights.untargeted_insult, MENACE: weights.untargeted_threat}
    window_size = weights.target_gap + 1

    def transitions(state: tuple[float | None, int], tag: str) -> Iterator[Transition]:
        penalty, remaining = state
        if tag in penalties:
            if penalty is None:
                yield HIT, (1.0, 0) if remaining else (penalties[tag], window_size), 1.0
        elif tag == TARGET:
            yield tag, (
                (None, window_size)
                if penalty is None
                else (1.0 if remaining else penalty, 0)
            ), 1.0
        else:
            yield tag, (penalty, max(remaining - 1, 0)), 1.0

    return Transducer.build(
        _TAGS, (None, 0), transitions, lambda state: state[0] or 0.0
    )


def _build_negation_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that down-weights a hit shortly after a negation.

    A pause or contrast word ("not only") ends the negation scope.
    """

    def transitions(remaining: int, tag: str) -> Iterator[Transition]:
        next_state = (
            weights.negation_gap + 1
            if tag == NEGATION
            else 0 if tag in (PAUSE, CONTRAST) else max(remaining - 1, 0)
        )
        yield tag, next_state, weights.negated if tag == HIT and remaining else 1.0

    return Transducer.build(_TAGS, 0, transitions)


def _build_reported_speech_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that down-weights a hit inside quotation marks or after a reporting verb.

    First-person reporting verbs ("I said") are ignored.
    """

    def transitions(state: tuple[bool, bool, bool], tag: str) -> Iterator[Transition]:
        is_reported, in_quote, follows_speaker = state
        next_state = (
            is_reported or (tag == REPORT and not follows_speaker),
            in_quote != (tag == QUOTE),
            tag == SPEAKER,
        )
        yield tag, next_state, (
            weights.reported if tag == HIT and (is_reported or in_quote) else 1.0
        )

    return Transducer.build(_TAGS, (False, False, False), transitions)


def build_abuse_grammar(weights: GrammarWeights = GrammarWeights()) -> Transducer:
    tagger = _build_insult_transducer().then(_build_threat_transducer(weights))
    return (
        tagger.then(_build_target_transducer(weights))
        .then(_build_negation_transducer(weights))
        .then(_build_reported_speech_transducer(weights))
    )
