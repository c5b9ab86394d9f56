"""A weighted grammar for scoring abusive clauses, composed of five finite-state transducers.

Words are first mapped to symbols. The insult and threat transducers rewrite their patterns, the
target transducer completes and upweights matches aimed at a person, and the negation and reported
speech transducers downweight matches in their scope. A clause's score is the sum of its match
weights, so "you are an idiot", "you are not an idiot" and "she said you are an idiot" all differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from playledger.llm.transducers import Rule, Transducer, compose, build_transducer

SYMBOLS = range(15)
(
    WORD,
    END,
    PAUSE,
    QUOTE,
    INSULT,
    INTENSIFIER,
    INTENT,
    VIOLENCE,
    SPEAKER,
    ADDRESSEE,
    THIRD_PARTY,
    NEGATION,
    REPORT,
    MENACE,
    ABUSE,
) = SYMBOLS

# A token is a word (including internal apostrophes), a clause delimiter or a quotation mark.
TOKEN_PATTERN = r"""\p{L}[\p{L}\p{M}]*(?:['’]\p{L}+)*|[.!?;,:"“”„«»]"""

# Lexicon for each word class: English plus the most common German, French and Spanish forms.
WORD_CLASSES = {
    END: ". ! ? ; but however although aber sondern mais pero",
    PAUSE: ", :",
    QUOTE: '" “ ” „ « »',
    INSULT: """
        asshole assholes bastard bastards bitch clown clowns coward cretin disgusting dumb dumbass
        fool fools idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic
        scum scumbag stupid trash vermin worthless
        abschaum arschloch dummkopf trottel abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil
    """,
    INTENSIFIER: """
        absolute absolutely bloody complete completely damn fucking really such total totally utter
        utterly verdammter völlig sale vraiment maldito puto
    """,
    INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    VIOLENCE: """
        beat burn destroy hang hurt kill murder punch shoot stab strangle
        erschießen töten umbringen frapper tuer golpear matar
    """,
    SPEAKER: "i i've we we've ich wir j'ai nosotros yo",
    ADDRESSEE: "you you're your yourself yourselves dich dir euch toi tu vous eres tú usted",
    THIRD_PARTY: "he he's her him she she's them they they're ihn ils lui ella ellos él",
    NEGATION: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody not wasn't
        weren't won't wouldn't kein keine nicht niemals jamais pas nunca
    """,
    REPORT: """
        according alleged called claimed claims quoted reported said says shouted testified told
        wrote nannte sagte schrieb dit traité écrit dijo escribió llamó
    """,
}

WORD_SYMBOLS = {
    word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
}

# Scope, in tokens, of an intensifier, an intent word, a violent verb, a target and a negation.
INTENSIFIER_WINDOW = 2
INTENT_WINDOW = 4
OBJECT_WINDOW = 3
TARGET_WINDOW = 4
NEGATION_WINDOW = 3


class GrammarWeights(NamedTuple):
    """Multipliers applied to a match. An unmodified insult scores its word's own weight."""

    intensified: float = 1.5
    threat: float = 2.0
    addressee: float = 3.0
    third_party: float = 2.0
    negated: float = 0.05
    reported: float = 0.1


def build_grammar(weights: GrammarWeights = GrammarWeights()) -> Transducer:
    rules = (
        (_skip_pauses(_build_insult_rule(weights)), 0),
        (_skip_pauses(_build_threat_rule(weights)), 0),
        (_skip_pauses(_build_target_rule(weights)), (WORD, 0, 0)),
        (_build_negation_rule(weights), 0),
        (_build_reported_speech_rule(weights), (False, False, False)),
    )
    return compose(
        *(
            build_transducer(rule, initial_state, len(SYMBOLS))
            for rule, initial_state in rules
        )
    )


def score_clause(
    grammar: Transducer, symbols: Sequence[int], word_weights: Sequence[float]
) -> float:
    """Score a clause by summing the grammar weight times the word weight over its matches."""
    state, total = 0, 0.0
    for symbol, word_weight in zip(symbols, word_weights):
        state, output, weight = grammar[state][symbol]
        if output == ABUSE:
            total += weight * word_weight
    return total


def _skip_pauses(rule: Rule) -> Rule:
    """Wrap ``rule`` to pass ``PAUSE`` symbols through without counting them against its window."""
    return lambda state, symbol: (
        (state, symbol, 1.0) if symbol == PAUSE else rule(state, symbol)
    )


def _build_insult_rule(weights: GrammarWeights):
    """Build the rule that rewrites ``INTENSIFIER? INSULT`` to ``ABUSE``."""

    def rule(window, symbol):
        if symbol == INSULT:
            return window, ABUSE, weights.intensified if window else 1.0
        return (
            INTENSIFIER_WINDOW if symbol == INTENSIFIER else max(window - 1, 0),
            symbol,
            1.0,
        )

    return rule


def _build_threat_rule(weights: GrammarWeights):
    """Build the rule that rewrites ``VIOLENCE`` to ``MENACE`` after ``INTENT``, else to ``WORD``."""

    def rule(window, symbol):
        if symbol == VIOLENCE:
            return window, MENACE if window else WORD, 1.0
        return INTENT_WINDOW if symbol == INTENT else max(window - 1, 0), symbol, 1.0

    return rule


def _build_target_rule(weights: GrammarWeights):
    """Build the rule that upweights targeted ``ABUSE`` and emits it for a targeted ``MENACE``."""
    multipliers = {
        ADDRESSEE: weights.addressee,
        THIRD_PARTY: weights.third_party,
        WORD: 1.0,
    }

    def rule(state, symbol):
        target, target_window, object_window = state
        if symbol in (ADDRESSEE, THIRD_PARTY):
            output, weight = (
                (ABUSE, weights.threat * multipliers[symbol])
                if object_window
                else (symbol, 1.0)
            )
            return (symbol, TARGET_WINDOW, 0), output, weight
        if symbol == INTENT:
            # A person mentioned before the intent word is the subject, not the target.
            return (WORD, 0, 0), symbol, 1.0
        if symbol == MENACE and target_window:
            return state, ABUSE, weights.threat * multipliers[target]
        if symbol == MENACE:
            return (WORD, 0, OBJECT_WINDOW), MENACE, 1.0
        if symbol == ABUSE:
            return state, ABUSE, multipliers[target]
        return (
            (
                target if target_window > 1 else WORD,
                max(target_window - 1, 0),
                max(object_window - 1, 0),
            ),
            symbol,
            1.0,
        )

    return rule


def _build_negation_rule(weights: GrammarWeights):
    """Build the rule that downweights ``ABUSE`` after a ``NEGATION``.

    A pause ends the negation window, and only ``WORD`` symbols count against it.
    """

    def rule(window, symbol):
        if symbol == NEGATION:
            return NEGATION_WINDOW, symbol, 1.0
        if symbol == PAUSE:
            return 0, symbol, 1.0
        weight = weights.negated if window and symbol == ABUSE else 1.0
        return max(window - (symbol == WORD), 0), symbol, weight

    return rule


def _build_reported_speech_rule(weights: GrammarWeights):
    """Build the rule that downweights ``ABUSE`` after a ``REPORT`` verb or inside quotation marks.

    First-person forms such as "I said" or "we told" do not start reported speech, since the words
    are still the author's own.
    """

    def rule(state, symbol):
        reported, quoted, after_speaker = state
        weight = weights.reported if (reported or quoted) and symbol == ABUSE else 1.0
        reported = reported or (symbol == REPORT and not after_speaker)
        return (
            (reported, quoted != (symbol == QUOTE), symbol == SPEAKER),
            symbol,
            weight,
        )

    return rule
