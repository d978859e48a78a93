"""Quality scores from a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts.  Each path from a root to a
node is a rule, a conjunction of comparisons.  A logistic regression with an L1
penalty gives most rules the weight 0; the rest are compiled into one Spark column
expression, so scoring runs inside the scan of the texts (after Friedman and
Popescu, "Predictive Learning via Rule Ensembles", 2008).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most, those of the smallest hash.
MOST_LABELLED = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.002

Rule = tuple[tuple[int, bool, float], ...]


def _share(text: Column, kind: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{kind}]+", "")) / F.greatest(F.length(text), F.lit(1))


def text_statistics(text: Column) -> dict[str, Column]:
    """Measures of a whole text that say how it is written, not what about; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x != "")
    n = F.greatest(F.size(words), F.lit(1))
    return {
        "words": F.log1p(F.size(words)),
        "word_length": F.length(text) / n,
        "different_words": F.log1p(F.size(F.array_distinct(words))) / F.log1p(n),
        "different_lines": F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
        "line_length": F.log1p(F.length(text) / F.greatest(F.size(lines), F.lit(1))),
        "capitals": _share(text, r"\p{Lu}"),
        "digits": _share(text, r"\p{N}"),
        "stops": _share(text, ".,;:"),
        "bars": F.length(F.regexp_replace(text, r"[^|]+", "")) / n,
        "marks": _share(text, r"!?*#$%&|<>{}=\[\]/_~^+@"),
    }


def paths(tree: str) -> list[Rule]:
    """The rules of a tree from Spark's printed form: a (feature, above, limit) for each step from the root."""
    found, path = [], []
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", tree, re.M):
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), (int(feature), sign == ">", float(limit)))]
        found.append(tuple(step for _, step in path))
    return found


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules over ``text_statistics``."""

    rules: tuple[tuple[float, Rule], ...]
    base: float

    def score(self, statistics: list[Column]) -> Column:
        terms = [F.when(_holds(rule, statistics), weight).otherwise(0.0) for weight, rule in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.base))))

    def describe(self) -> list[str]:
        names = list(text_statistics(F.lit("")))
        return [f"{w:+.3f} if " + " and ".join(f"{names[f]} {'>' if above else '<='} {limit:.4g}" for f, above, limit in rule)
                for w, rule in sorted(self.rules, key=lambda x: -abs(x[0]))]


def _holds(rule: Rule, statistics: list[Column]) -> Column:
    return reduce(Column.__and__, [statistics[f] > limit if above else statistics[f] <= limit for f, above, limit in rule])


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
              most_labelled: int = MOST_LABELLED) -> RuleModel:
    """Learn ``label`` (1 for good) from the texts alone.

    Labels other than 0 and 1 (nulls too) and labels without a document are left out.  If one of
    the two is missing, every text scores that share of ones, or 0.5 without labels.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(most_labelled)
    measures = text_statistics(F.col("text"))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id")
    rows = rows.select("label", *(m.cast("double").alias(c) for c, m in measures.items())).checkpoint().coalesce(1)  # a bounded sample
    ones, n = rows.agg(F.sum("label"), F.count("*")).first()
    if not n or ones in (0, n):
        return RuleModel((), (20.0 if ones else -20.0) if n else 0.0)
    rows = VectorAssembler(inputCols=list(measures), outputCol="measures").transform(rows)
    forest = RandomForestClassifier(featuresCol="measures", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in paths(tree.toDebugString)})
    columns = [F.col(c) for c in measures]
    marks = rows.select("label", *(_holds(rule, columns).cast("double").alias(f"r{k}") for k, rule in enumerate(rules)))
    marks = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="marks").transform(marks)
    lasso = LogisticRegression(featuresCol="marks", labelCol="label", elasticNetParam=1.0, regParam=PENALTY, maxIter=100,
                               standardization=False).fit(marks.select("label", "marks"))
    weights = lasso.coefficients.toArray().tolist()
    return RuleModel(tuple((w, rule) for w, rule in zip(weights, rules, strict=True) if w), lasso.intercept)


def with_score(docs: DataFrame, model: RuleModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for each whole text, higher for better ones; null and empty texts have one too."""
    measures = text_statistics(F.col(text))
    names = {c: f"_{score}_{c}" for c in measures}
    docs = docs.withColumns({names[c]: m.cast("double") for c, m in measures.items()})
    return docs.withColumn(score, model.score([F.col(c) for c in names.values()])).drop(*names.values())
