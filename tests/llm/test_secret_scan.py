"""Secret scan: trigram queries, and spans against Python's own regular expressions.

Every password, key and token below is made up for the test.
"""

import random
import re

from saldo.llm.secret_scan import COMMON, MARKED, find_secrets
from saldo.llm.trigram_query import trigram_query


def test_queries():
    word = lambda s: frozenset(s[i : i + 3] for i in range(len(s) - 2))
    assert trigram_query("(?i:api_?KEY) *= *[a-z]+") == [{word("api_key"), word("apikey")}]
    assert trigram_query("begin [A-Z ]*end.") == [{word("begin ")}, {word("end")}]
    assert trigram_query("(abc|de)f") == [{word("abcf"), word("def")}]
    assert trigram_query("(abc)+x{2}") == [{word("abc")}]
    assert trigram_query("[0-9a-f]{24,}") == trigram_query("ab|abc") == trigram_query("(abc)*") == trigram_query("(abc|.)") == []


def _plain(text, rules):
    """Search every text for every rule."""
    out = []
    for n, rule in enumerate(rules):
        for m in re.finditer(rule.pattern.replace("(?i:", "(?ai:"), text or ""):
            if len(m[rule.group]) >= rule.least:
                out.append((m.start(), n, m.end()))
    return [(rules[n].kind, a, b) for a, n, b in sorted(out)]


ODD = [
    None, "", "token=token: abcdefgh", "TOKEN='tok' Password : \"hunter2x\"", "secret=secret=abcdefgh", "é😀 api-key=abcdefgh ApiKey=abcdefgh😀",
    "a\nb\r\npasswd\n=abcdefgh passwd =\x20abcdefgh", "AKIA" + "A" * 15 + " AKIAAKIA" + "Z9" * 8, "f" * 23 + "g" + "0" * 24 + "G" + "ab12" * 9,
    "-----BEGIN RSA PRIVATE KEY-----\n-----BEGIN PRIVATE KEY-----", "eyJhbGciOi00.eyJzdWIiOi00.c2lnbmVk00", "ghp_" + "a1" * 18,
    "token=abcdefg " * 3000, "x" * 200_000 + " secret: 123456", "ſecret=abcdefgh toKen=abcdefgh",
]


def test_against_plain_search(spark):
    pick = random.Random(5)
    parts = ["password", "secret", "=", ":", " ", "'", "AKIA", "ABCDEFGH01234567", "deadbeef", "0123456789ab", "é", "😀", "\n", "api_key", "key", "words"]
    texts = ODD + ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(300)]
    rows = [(None if i % 7 == 0 else i // 2, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, likely int")
    rules = COMMON + MARKED
    got = find_secrets(docs).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r[0], [tuple(s) for s in r[1]]) for r in got), key=key) == sorted(((r[0], _plain(r[1], rules)) for r in rows), key=key)
    assert find_secrets(docs.limit(0)).collect() == []
    # No rule with mandatory trigrams: no index.
    assert {len(r[1]) for r in find_secrets(docs.where("text like 'fff%'"), COMMON[2:]).collect()} == {2}
