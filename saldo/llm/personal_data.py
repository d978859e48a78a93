"""Personal data in texts: fixed patterns, widened by a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers.  What they miss is
often another spelling of the same thing, so every token with a digit or an @ sign
gets a label in a random field: tokens next to each other are linked, and so are
distant tokens that are equal or hold the same digits or name.  Tokens inside a pattern's
match keep its label; loopy belief propagation carries it to the others.
Their spans are reported under a kind of their own, ``likely_...``.

Potentials are learned from the patterns' own matches by pseudo-likelihood (after
Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in
Information Extraction", 2004).  Patterns label by a token's looks alone, so looks would
explain every label and the links nothing.  Each token is therefore learned from three times: whole,
with its looks hidden, and with its neighbours hidden too (after Sutton, Sindelar and McCallum, "Reducing Weight
Undertraining in Structured Discriminative Learning", 2006).
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_DIGITS = re.compile(r"[^0-9]+")
_EDGE = "\"'()[]{}<>,;:.!?*#$%&|"

#: Documents that the potentials are learned from at most.
SAMPLE = 5000
#: Characters between two tokens that still stand next to each other.
NEAR = 30
ROUNDS, SURE = 10, 0.5
LABELS = 1 + len(KINDS)


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _valid(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match.split("."))
    if kind in ("card", "phone"):
        digits = _DIGITS.sub("", match)
        return 16 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 8 <= len(digits) <= 15
    return True


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all valid matches, by kind and start; matches of different kinds may overlap."""
    return [(k, *m.span()) for k, kind in enumerate(KINDS) if (kind != "email" or "@" in text) and (kind != "phone" or "+" in text)
            for m in PATTERNS[kind].finditer(text) if _valid(kind, m[0])]


def _measures(token: str) -> list[float]:
    number = _DIGITS.sub("", token)
    digits = len(number)
    return [1.0, "@" in token, token.count(".") == 3, "+" in token, "-" in token, any(c.isalpha() for c in token),
            token.isdigit(), 16 <= digits <= 19 and _luhn(number), *(lo <= digits <= hi for lo, hi in ((0, 3), (4, 7), (8, 15), (16, 19), (20, math.inf)))]


def _same(token: str) -> str:
    """What equal or similar tokens have in common: the digits, or the name before an @ sign."""
    digits = _DIGITS.sub("", token)
    return digits if len(digits) >= 6 else token.partition("@")[0].lower() if "@" in token else token.lower()


def field(text: str, base: list[tuple[int, int, int]]):
    """The random field of a text: token spans, measures, labels by pattern, and two tables of edges."""
    spans, rows, labels, near, skip = [], [], [], [], []
    last: dict[str, int] = {}
    marks = sorted((start, end, kind) for kind, start, end in base)
    at = reach = 0
    for match in _TOKEN.finditer(text):
        token = match[0].strip(_EDGE)
        start = match.start() + match[0].find(token) if token else match.start()
        if not token or not any(c in "0123456789@" for c in token):
            continue
        i, end = len(spans), start + len(token)
        while at < len(marks) and marks[at][1] <= start:
            at += 1
        labels.append(next((kind + 1 for s, e, kind in marks[at : at + 4] if s < end and e > start), 0))
        beside = i > 0 and start - reach <= NEAR
        if beside:
            near.append((i - 1, i))
        if (k := last.get(same := _same(token))) is not None and not (beside and k == i - 1):
            skip.append((k, i))
        last[same], reach = i, end
        spans.append((start, end))
        rows.append(_measures(token))
    return spans, rows, labels, near, skip


def propagate(alone: np.ndarray, edges: np.ndarray, pull: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Marginals by loopy belief propagation, exact on trees of a depth up to ``rounds``.

    alone: log potentials (nodes, labels); edges: (edges, 2); pull: log potentials (edges, labels, labels).
    """
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    pull = np.concatenate([pull, pull.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    sent = np.zeros((len(source), alone.shape[1]))
    for _ in range(rounds if len(edges) else 0):
        belief = alone.copy()
        np.add.at(belief, target, sent)
        joint = (belief[source] - sent[back])[:, :, None] + pull
        top = joint.max(axis=1, keepdims=True)
        new = np.log(np.exp(joint - top).sum(axis=1)) + top[:, 0]
        sent = new - new.max(axis=1, keepdims=True)
    np.add.at(alone := alone.copy(), target, sent)
    odds = np.exp(alone - alone.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _neighbours(n: int, labels: np.ndarray, edges: list) -> np.ndarray:
    out = np.zeros((n, LABELS))
    for a, b in edges:
        out[a, labels[b]] += 1
        out[b, labels[a]] += 1
    return out


def _examples(batches):
    """Tokens as (measures, labels of neighbours, own label), whole and in part, equal ones counted once per batch."""
    for batch in batches:
        seen: dict[tuple, int] = {}
        for text in batch.column(0).to_pylist():
            _, rows, labels, near, skip = field(text, find_patterns(text))
            if rows:
                y = np.array(labels)
                sides = np.minimum(np.hstack([_neighbours(len(y), y, near), _neighbours(len(y), y, skip)]), 2)
                whole = np.hstack([np.array(rows, float), sides, y[:, None]])
                hidden = [np.where(np.arange(whole.shape[1]) < known, 0, whole) for known in (len(rows[0]), len(rows[0]) + LABELS)]
                for row in np.vstack([whole, *hidden]).astype(int).tolist():
                    seen[tuple(row)] = seen.get(tuple(row), 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(list(map(list, seen)), pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], ["x", "n"])


def learn_potentials(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_size: int = SAMPLE) -> np.ndarray:
    """Weights (measures and neighbours' labels, labels) by pseudo-likelihood on about ``sample_size`` documents or all, if fewer."""
    every = max(1, docs.count() // sample_size)
    sample = docs.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).where(F.col(text).rlike("[0-9@]")).select(text)
    # Different examples are few: counts of small numbers.
    seen = sample.mapInArrow(_examples, "x array<int>, n long").groupBy("x").agg(F.sum("n").alias("n")).orderBy("x").toPandas()
    if not len(seen):
        return np.zeros((len(_measures("")) + 2 * LABELS, LABELS))
    return fit(np.array(seen["x"].tolist(), float), seen["n"].to_numpy(float))


def fit(data: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logistic weights of the labels in the last column, each row counted ``n`` times."""
    width = data.shape[1] - 1
    x, y, w = data[:, :-1], np.eye(LABELS)[data[:, -1].astype(int)], np.zeros((width, LABELS))
    pace = np.zeros_like(w)
    for _ in range(500):
        odds = np.exp((z := x @ w) - z.max(axis=1, keepdims=True))
        slope = x.T @ ((y - odds / odds.sum(axis=1, keepdims=True)) * n[:, None]) / n.sum() - 1e-4 * w
        pace += slope**2
        w += 0.5 * slope / np.sqrt(pace + 1e-12)
    return w


def label_tokens(text: str, base: list[tuple[int, int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """(kind, start, end) of tokens outside all patterns that the random field takes for personal data."""
    spans, rows, labels, near, skip = field(text, base)
    if not rows:
        return []
    k = len(rows[0])
    alone = np.array(rows, float) @ weights[:k]
    labels = np.array(labels)
    fixed = np.flatnonzero(labels)
    alone[fixed] = -50
    alone[fixed, labels[fixed]] = 0
    beside, apart = weights[k : k + LABELS], weights[k + LABELS :]
    pull = np.repeat([(beside + beside.T) / 2, (apart + apart.T) / 2], [len(near), len(skip)], axis=0)
    sure = propagate(alone, np.array(near + skip, int).reshape(-1, 2), pull)
    best = sure.argmax(axis=1)
    return [(int(b) - 1, *spans[i]) for i, b in enumerate(best) if b and not labels[i] and sure[i, b] >= SURE]


def _found(batches, weights: np.ndarray):
    for batch in batches:
        out = []
        for text in batch.column("text").to_pylist():
            base = find_patterns(text) if text else []
            more = sorted(label_tokens(text, base, weights)) if text else []
            counts = [sum(b[0] == k for b in base) for k in range(len(KINDS))]
            plain = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in base)
            out.append((*counts, plain, ",".join(filter(None, [plain, *(f"likely_{KINDS[k]}:{a}:{b}" for k, a, b in more)]))))
        columns = list(zip(*out, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                                         ["id", *KINDS, "base", "spans"])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_size: int = SAMPLE) -> DataFrame:
    """Spans of personal data in each whole text.

    Returns one row per row of ``docs``: (key, n_email, n_ip, n_card, n_phone, base, spans).
    The counts and ``base`` are those of the patterns; ``spans`` adds what the random field found.
    Spans read ``kind:start:end`` in code points, end exclusive, joined by commas.  Null and empty texts
    have none.  Other columns are not read.  The random field is fitted on about ``sample_size`` documents.
    """
    weights = learn_potentials(docs, key, text, sample_size)
    # Texts without a digit or @ sign hold nothing to find, so they are not sent to Python.
    rows = docs.select(F.col(key).alias("id"), F.when(F.col(text).rlike("[0-9@]"), F.col(text)).alias("text"))
    found = rows.mapInArrow(lambda b: _found(b, weights), f"id {docs.schema[key].dataType.simpleString()}, email long, ip long, card long, phone long, base string, spans string")
    return found.toDF(key, *(f"n_{k}" for k in KINDS), "base", "spans")
