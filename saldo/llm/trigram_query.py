"""What three-letter pieces a text must hold for a regular expression to match it.

The parse tree of the expression is read as a chain of runs: each run is a set of
strings of which one must appear, and anything may stand between two runs (after Russ Cox,
"Regular Expression Matching with a Trigram Index", 2012).
"""

from __future__ import annotations

import re._constants as op
import re._parser as tree
from itertools import product

#: Strings in a run at most; a longer list is split into two shorter runs, which ask for less.
MOST_STRINGS = 64
ANYTHING = [{""}, {""}]

Runs = list[set[str]]
Query = list[set[frozenset[str]]]


def _then(a: Runs, b: Runs) -> Runs:
    if len(a[-1]) * len(b[0]) > MOST_STRINGS:
        return a + b
    return [*a[:-1], {x + y for x, y in product(a[-1], b[0])}, *b[1:]]


def _chain(items) -> Runs:
    out: Runs = [{""}]
    for item in items:
        out = _then(out, _runs(*item))
    return out


def _runs(kind, value) -> Runs:
    if kind is op.LITERAL:
        return [{chr(value).lower()}]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return [{chr(v).lower() for _, v in value}]
    if kind is op.SUBPATTERN:
        return _chain(value[-1])
    if kind is op.BRANCH:
        ways = [_chain(way) for way in value[1]]
        return [set().union(*(w[0] for w in ways))] if all(len(w) == 1 for w in ways) else ANYTHING
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, body = value
        once = _chain(body)
        if (least, most) == (0, 1) and len(once) == 1:
            return [once[0] | {""}]
        return _then(once, ANYTHING) if least else ANYTHING
    return [{""}] if kind in (op.AT, op.ASSERT, op.ASSERT_NOT) else ANYTHING


def _pieces(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str) -> Query:
    """Conditions on the lower-case trigrams of a text that ``pattern`` matches.

    All conditions must hold; each is a set of alternatives, and of one alternative all
    trigrams must appear.  An empty list says that nothing is known and a text has to be read.
    """
    return [{_pieces(s) for s in run} for run in _chain(tree.parse(pattern)) if min(map(len, run)) >= 3]
