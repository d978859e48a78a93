"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regular expression says which trigrams a matching text must hold
(:mod:`saldo.llm.trigram_query`).  An index lists the texts of every such trigram; the lists
are intersected as the rules ask, and only the texts that are left are searched.  A rule
without mandatory trigrams, such as a long run of hexadecimal digits, searches all texts.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.trigram_query import Query, trigram_query
from saldo.operators.broadcast import bounded_broadcast


class Rule(NamedTuple):
    """A secret: ``pattern`` must read the same in Java and Python; the text of ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assigned passwords and keys, cloud access keys, and long hexadecimal numbers.
COMMON = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Forms that name themselves: private keys, signed web tokens, repository access tokens.
MARKED = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
)

SPANS = "array<struct<start:int,rule:int,end:int>>"


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Leftmost non-overlapping matches with their places in code points; each is found together with the text before it."""
    pattern = F.lit(rf"\G(?s:(.*?))({rule.pattern})")
    before, match, value = (F.regexp_extract_all(text, pattern, F.lit(g)) for g in (1, 2, 2 + rule.group))
    pieces = F.zip_with(F.zip_with(before, match, lambda b, m: F.struct(F.length(b).alias("gap"), F.length(m).alias("size"))),
                        value, lambda p, v: F.struct(p["gap"].alias("gap"), p["size"].alias("size"), (F.length(v) >= rule.least).alias("counts")))

    def add(so_far: Column, p: Column) -> Column:
        start = so_far["at"] + p["gap"]
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), (start + p["size"]).alias("end"))
        out = F.when(p["counts"], F.concat(so_far["out"], F.array(span))).otherwise(so_far["out"])
        return F.struct((start + p["size"]).alias("at"), out.alias("out"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out")), add, lambda s: s["out"])


def _holds(query: Query, found: Column) -> Column:
    """Whether the trigrams in ``found`` meet the query."""
    out = F.lit(True)
    for alternatives in query:
        one = F.lit(False)
        for needed in sorted(map(sorted, alternatives)):
            one |= F.size(F.array_except(F.array(*map(F.lit, needed)), found)) == 0
        out &= one
    return out


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, text): for each trigram, the hashes of the texts that hold it in upper or lower case."""
    low = texts.select("hash", F.lower("text").alias("low"))
    found = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("low"), t))
    return low.select(F.explode(found).alias("trigram"), F.col("hash").alias("text"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = COMMON + MARKED, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the matches of all rules in each whole text.

    Returns one row per row of ``docs``: (key, secrets), an array of (kind, start, end) sorted by
    start and the order of the rules; places are code points, ends exclusive.  Matches of one rule
    never overlap, those of different rules may.  Null and empty texts have none.  Keys may be null
    or repeated: texts are looked up by their hash, and two texts of one hash are searched for the
    rules of both.  Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    search = {rule.kind: F.col("text").rlike(rule.pattern) for rule in rules}
    if queries:
        trigrams = sorted({t for query in queries.values() for alternatives in query for needed in alternatives for t in needed})
        lists = trigram_index(rows, trigrams).groupBy("text").agg(F.collect_set("trigram").alias("found"))
        likely = F.array_compact(F.array(*[F.when(_holds(query, F.col("found")), F.lit(kind)) for kind, query in queries.items()]))
        likely = lists.select(F.col("text").alias("hash"), likely.alias("likely")).where(F.size("likely") > 0).checkpoint()
        rows = rows.join(bounded_broadcast(likely), "hash", "left")
        search |= {kind: F.array_contains("likely", kind) for kind in queries}
    found = [F.when(search[rule.kind], _spans(F.col("text"), rule, n)).otherwise(F.array().cast(SPANS)) for n, rule in enumerate(rules)]
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    secrets = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(
        F.get(kinds, s["rule"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select(F.col("id").alias(key), secrets.alias("secrets"))
