"""Weighted transducers that tell insults and threats from ordinary, denied, reported and playful uses.

A clause is a string of symbols, one for each word or comma, ended by "end".
Each transducer below is a table of rules.  It reads the symbols of the one
before it and writes one symbol for each, with a factor.  ``compose`` joins
them into a single automaton; a path through it accuses one statement of the
clause, and the factors along the path multiply to that statement's weight.

A word may be read in two ways, such as "kill" as harm or as a plain word.
Harm can only be read where a threat may follow, so every other use leaves
no path that accuses it.
"""

from __future__ import annotations

from functools import cache, reduce
from typing import NamedTuple

# What words say.  Words of no class, and all symbols a transducer has no rule for, pass as they are.
CLASSES = {
    "speaker": {"i", "we"},
    "pledge": {"i'll", "we'll", "i'm", "we're", "ima", "imma"},
    "intent": {"will", "shall", "gonna", "going", "to", "am", "are", "wanna", "want"},
    "urge": {"go", "should", "must", "just", "please"},
    "you": {"you", "u", "ya"},
    "self": {"yourself", "yourselves"},
    "other": {"your", "yours", "he", "she", "they", "him", "her", "them", "these", "those", "people"},
    "not": {"not", "no", "never", "nobody", "without", "cannot", "isn't", "aren't", "wasn't", "weren't", "don't",
            "doesn't", "didn't", "won't", "wouldn't", "can't", "couldn't", "shouldn't"},
    "but": {"but"},
    "said": {"said", "says", "called", "calls", "wrote", "writes", "quoted", "quote", "claimed", "reported"},
    "play": {"game", "games", "chess", "poker", "tennis", "match", "race", "round", "quiz"},
    "severe": {"up", "dead", "death", "senseless"},
    "pause": {","},
}
SYMBOL_OF = {word: symbol for symbol, words in CLASSES.items() for word in words}
ALPHABET = ("word", "harm", "insult", "end", *CLASSES)

DENIED = REPORTED = PLAYFUL = 0.2


class Rule(NamedTuple):
    """In ``state``, on any of ``symbols`` (``*``: all without a rule, but harm): go on, write and weigh."""
    state: str
    symbols: str
    following: str
    output: str = ""  # the symbol that was read
    factor: float = 1.0


def _openings(state: str, **changes: str) -> list[Rule]:
    """Where any word may begin a threat; ``changes`` names other states to go to."""
    following = {"speaker": "speaker", "pledge": "ready", "intent": "bare", "urge": "urged", "you": "you",
                 "pause": "start", "*": "idle"} | changes
    return [Rule(state, symbol, target) for symbol, target in following.items()]


# Somebody announces harm to a person ("I will hurt you") or urges them to it ("go hurt yourself").
THREATS = [
    *_openings("start"), Rule("start", "harm", "urging", "word"),
    *_openings("idle"),
    *_openings("speaker", intent="ready", **{"not": "speaker"}), Rule("speaker", "harm", "told", "word"),
    *_openings("ready", intent="ready", urge="ready", word="close", **{"not": "ready"}),
    Rule("ready", "harm", "announced", "word"),
    *_openings("close", intent="ready"), Rule("close", "harm", "announced", "word"),
    *_openings("bare"), Rule("bare", "harm", "told", "word"),
    *_openings("urged", word="urged once"), Rule("urged", "harm", "urging", "word"),
    *_openings("urged once"), Rule("urged once", "harm", "urging", "word"),
    *_openings("you", speaker="you, speaker"),
    *_openings("you, speaker", intent="ready"), Rule("you, speaker", "harm", "last", "word"),
    Rule("you, speaker", "harm", "told", "word"),
    Rule("announced", "you", "struck", "threat", 3.0), Rule("announced", "other", "struck", "threat"),
    Rule("told", "you other self", "struck", "threat"),
    Rule("urging", "self", "struck", "threat", 3.0), Rule("urging", "other", "struck", "threat"),
    Rule("last", "end", "idle", "threat", 3.0),
    *_openings("struck", intent="struck"), Rule("struck", "severe", "idle", "word", 2.0),
]
# An insult weighs more once the clause is about a person.
TARGETS = [
    Rule("nobody", "you other", "somebody"), Rule("nobody", "*", "nobody"),
    Rule("somebody", "insult", "somebody", "insult", 1.2), Rule("somebody", "*", "somebody"),
]
# A denial holds up to "but", or to a comma after which somebody is addressed or speaks.
DENIALS = [
    Rule("plain", "not", "denied"), Rule("plain", "*", "plain"),
    Rule("denied", "insult threat", "denied", factor=DENIED), Rule("denied", "but", "plain"),
    Rule("denied", "pause", "paused"), Rule("denied", "*", "denied"),
    Rule("paused", "insult threat", "denied", factor=DENIED), Rule("paused", "pause", "paused"),
    Rule("paused", "you speaker pledge urge but", "plain"), Rule("paused", "*", "denied"),
]
# What others said is reported; what the speaker says is not.
REPORTS = [
    Rule("plain", "speaker", "speaker"), Rule("plain", "said", "reported"), Rule("plain", "*", "plain"),
    Rule("speaker", "speaker", "speaker"), Rule("speaker", "*", "plain"),
    Rule("reported", "insult threat", "reported", factor=REPORTED), Rule("reported", "*", "reported"),
]
# Threats are banter where the clause speaks of a game, before or after.
GAMES = [
    Rule("plain", "play", "playing"), Rule("plain", "threat", "threatened"), Rule("plain", "*", "plain"),
    Rule("playing", "threat", "playing", factor=PLAYFUL), Rule("playing", "*", "playing"),
    Rule("threatened", "play", "playing", factor=PLAYFUL), Rule("threatened", "*", "threatened"),
]
# Accuses exactly one statement.
CHOICE = [
    Rule("open", "insult threat", "accused"), Rule("open", "*", "open"), Rule("accused", "*", "accused"),
]

State = tuple[str, ...]
Arcs = dict[tuple[State, str], list[tuple[State, str, float]]]


def arcs_of(rules: list[Rule]) -> tuple[State, Arcs]:
    """The first state of a table, and what it does in each state on each symbol."""
    arcs: Arcs = {}
    for state in dict.fromkeys(rule.state for rule in rules):
        own = [(symbol, rule) for rule in rules if rule.state == state for symbol in rule.symbols.split()]
        named = {symbol for symbol, _ in own}
        for symbol in (*ALPHABET, "threat"):
            wanted = symbol if symbol in named or symbol == "harm" else "*"
            arcs[(state,), symbol] = [((rule.following,), rule.output or symbol, rule.factor)
                                      for name, rule in own if name == wanted]
    return (rules[0].state,), arcs


def compose(first: tuple[State, Arcs], second: tuple[State, Arcs]) -> tuple[State, Arcs]:
    """One transducer that does what ``second`` does with the output of ``first``."""
    (start, arcs), (other_start, other_arcs) = first, second
    symbols = {symbol for _, symbol in arcs}
    composed: Arcs = {}
    reached, waiting = {(start, other_start)}, [(start, other_start)]
    while waiting:
        here, there = waiting.pop()
        for symbol in symbols:
            out = composed[here + there, symbol] = []
            for following, middle, factor in arcs.get((here, symbol), ()):
                for other_following, output, other_factor in other_arcs.get((there, middle), ()):
                    out.append((following + other_following, output, factor * other_factor))
                    if (following, other_following) not in reached:
                        reached.add((following, other_following))
                        waiting.append((following, other_following))
    return start + other_start, composed


TABLES = (THREATS, TARGETS, DENIALS, REPORTS, GAMES, CHOICE)


@cache
def automaton() -> tuple[State, Arcs]:
    """All transducers as one, composed once in each process."""
    return reduce(compose, map(arcs_of, TABLES))


def strongest(symbols: list[list[tuple[str, float]]]) -> float:
    """The weight of the strongest statement of a clause, 0 if it makes none.

    ``symbols`` holds the ways to read each word, each with its own weight.
    """
    start, arcs = automaton()
    best = {start: 1.0}
    for readings in [*symbols, [("end", 1.0)]]:
        reached: dict[State, float] = {}
        for state, weight in best.items():
            for symbol, own in readings:
                for following, _, factor in arcs[state, symbol]:
                    product = weight * own * factor
                    if product > reached.get(following, 0.0):
                        reached[following] = product
        best = reached
    return max((weight for state, weight in best.items() if state[-1] == "accused"), default=0.0)
