"""A grammar for abusive clauses, implemented as a cascade of transducers over word classes.

The cascade emits ``MATCH`` at the end of each clause that contains an insult or a threat. The weights accumulated since
the previous clause give the log-odds that this clause is toxic.
"""

from functools import reduce

from staytrail.llm.toxicity.transducers import ArcTable, Transducer

WORD = "word"
TARGET = "target"
NEGATOR = "negator"
REPORT = "report"
INTENT = "intent"
HARM = "harm"
QUOTE = "quote"
PAUSE = "pause"
END = "end"
LINE = "line"
THREAT = "threat"
DENIED = "denied"
MATCH = "match"

# Maps each insult severity grade to the log-odds of a clause with one such word and no other evidence.
INSULT_GRADES = {
    "insult1": -2.0,
    "insult2": -1.2,
    "insult3": 0.0,
    "insult4": 1.0,
    "insult5": 2.0,
}

ALPHABET = (
    WORD,
    TARGET,
    NEGATOR,
    REPORT,
    INTENT,
    HARM,
    QUOTE,
    PAUSE,
    END,
    LINE,
    *INSULT_GRADES,
)

# The prior log-odds of a clause, and the adjustments for a threat, a target and reported speech.
PRIOR = -3.0
THREATENING = 5.5
TARGETED = 1.5
REPORTED = -4.5

# Scope, in words, of negator, target, intent and harm symbols.
_NEGATION_REACH = 3
_TARGET_REACH = 5
_INTENT_REACH = 4
_HARM_REACH = 3

_BOUNDARIES = (END, LINE)
_ABUSE_SYMBOLS = (THREAT, *INSULT_GRADES)


def compile_grammar() -> ArcTable:
    """Compose the five transducers and the clause acceptor into a single arc table."""
    cascade = [
        Transducer(0, _negation_transition),
        Transducer((0, 0), _threat_transition),
        Transducer(None, _insult_transition),
        Transducer((0, 0), _target_transition),
        Transducer((False, False), _reported_speech_transition),
        Transducer(False, _clause_transition),
    ]
    return reduce(Transducer.compose, cascade).table(ALPHABET)


def _decrement_scope(reach: int, symbol: str) -> int:
    return 0 if symbol in _BOUNDARIES else max(0, reach - 1)


def _negation_transition(reach: int, symbol: str) -> tuple[int, str, float]:
    """Cancel an insult or harm word within the scope of a negator: "not an idiot", "will never hurt you"."""
    if symbol == NEGATOR:
        return _NEGATION_REACH, symbol, 0.0
    if reach and (symbol == HARM or symbol in INSULT_GRADES):
        return reach, DENIED, 0.0
    return 0 if symbol == PAUSE else _decrement_scope(reach, symbol), symbol, 0.0


def _threat_transition(
    state: tuple[int, int], symbol: str
) -> tuple[tuple[int, int], str, float]:
    """Finds an intent, a harm and a target in this order: "I will hurt you", but not "I will kill the process"."""
    intent_scope, harm_scope = state
    if symbol == TARGET and harm_scope:
        return (0, 0), THREAT, THREATENING
    if symbol == HARM and intent_scope:
        return (0, _HARM_REACH), symbol, 0.0
    return (
        (
            (
                _INTENT_REACH
                if symbol == INTENT
                else _decrement_scope(intent_scope, symbol)
            ),
            _decrement_scope(harm_scope, symbol),
        ),
        symbol,
        0.0,
    )


def _insult_transition(state: None, symbol: str) -> tuple[None, str, float]:
    """Weight each insult by its severity grade."""
    return (
        state,
        symbol,
        INSULT_GRADES[symbol] - PRIOR if symbol in INSULT_GRADES else 0.0,
    )


def _target_transition(
    state: tuple[int, int], symbol: str
) -> tuple[tuple[int, int], str, float]:
    """Add weight when an insult and a target occur close together, in either order."""
    target_scope, insult_scope = state
    if symbol in INSULT_GRADES:
        return (
            ((0, 0), symbol, TARGETED)
            if target_scope
            else ((0, _TARGET_REACH), symbol, 0.0)
        )
    if symbol == TARGET:
        return (
            ((0, 0), symbol, TARGETED)
            if insult_scope
            else ((_TARGET_REACH, 0), symbol, 0.0)
        )
    return (
        (
            _decrement_scope(target_scope, symbol),
            _decrement_scope(insult_scope, symbol),
        ),
        symbol,
        0.0,
    )


def _reported_speech_transition(
    state: tuple[bool, bool], symbol: str
) -> tuple[tuple[bool, bool], str, float]:
    """Downweight abuse that follows a reporting verb in the same clause or is inside quotes on the same line."""
    is_reported, is_quoted = state
    weight = (
        REPORTED if symbol in _ABUSE_SYMBOLS and (is_reported or is_quoted) else 0.0
    )
    is_reported = symbol == REPORT or (is_reported and symbol not in _BOUNDARIES)
    is_quoted = is_quoted != (symbol == QUOTE) and symbol != LINE
    return (is_reported, is_quoted), symbol, weight


def _clause_transition(abusive: bool, symbol: str) -> tuple[bool, str, float]:
    """Emit ``MATCH`` at the end of a clause that contains abuse, and ``END`` at the end of any other clause."""
    if symbol in _BOUNDARIES:
        return (False, MATCH, PRIOR) if abusive else (False, END, 0.0)
    return abusive or symbol in _ABUSE_SYMBOLS, symbol, 0.0
