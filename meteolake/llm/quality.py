"""Text quality from a sparse ensemble of rules, learnt from document labels.

Each text is described by a few statistics (length, share of capitals, of
repeated words and the like).  The paths of small decision trees over them are
rules such as "few distinct words and many symbols".  A logistic regression
with a lasso penalty keeps the few rules that matter, and these become one
Spark expression, so that scoring a corpus runs without Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import stored

#: Labelled documents of each label that the rules are learnt from, at most.
SAMPLE_PER_LABEL = 10_000
TREES = 24
DEPTH = 3
#: Strength of the lasso penalty.
PENALTY = 0.002

#: Statistics of a text: SQL over ``text``, its ``words`` and its ``lines``.
STATISTICS = {
    "letters": "length(text)",
    "word_count": "size(words)",
    "word_length": "length(text) / size(words)",
    "capitals": r"length(regexp_replace(text, r'\P{Lu}+', '')) / greatest(length(text), 1)",
    "digits": "length(regexp_replace(text, '[^0-9]+', '')) / greatest(length(text), 1)",
    "marks": r"length(regexp_replace(text, r'[\p{L}\p{N}\s.,]+', '')) / size(words)",
    "stops": "length(regexp_replace(text, '[^.,]+', '')) / size(words)",
    "distinct_words": "size(array_distinct(words)) / size(words)",
    "line_words": "size(words) / size(lines)",
    "distinct_lines": "size(array_distinct(lines)) / size(lines)",
}


@dataclass(frozen=True)
class Rule:
    """Holds where all its conditions hold; adds ``weight`` to the log odds of good quality."""

    conditions: tuple[str, ...]
    weight: float = 0.0

    def sql(self) -> str:
        return " AND ".join(self.conditions)


@dataclass(frozen=True)
class Model:
    """A bias and weighted rules over the statistics."""

    bias: float
    rules: tuple[Rule, ...]

    def sql(self) -> str:
        """The probability of good quality as an expression over the statistics."""
        terms = [f"IF({rule.sql()}, {rule.weight!r}D, 0D)" for rule in self.rules]
        return f"1 / (1 + exp(-({' + '.join([f'{self.bias!r}D', *terms])})))"


def statistics(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """(id, every statistic, more columns); a null text counts as empty."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)
    parts = texts.selectExpr("*", r"split(text, r'\s+') AS words", r"split(text, r'\n') AS lines")
    return parts.selectExpr("id", *(f"CAST({sql} AS double) AS {name}" for name, sql in STATISTICS.items()), *more)


def tree_paths(tree: str) -> set[tuple[str, ...]]:
    """The conditions of each node below the root, from a tree's printed form."""
    paths, open_conditions = set(), []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1]) - 2
            condition = f"{list(STATISTICS)[int(found[2])]} {found[3]} {float(found[4])!r}D"
            open_conditions[depth:] = [condition]
            paths.add(tuple(open_conditions))
    return paths


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Learn the rules from at most ``per_label`` documents of each label.

    The sample is drawn by a hash of the id, so it does not depend on how the
    table is stored.  Rows without a label are left out.  With documents of one
    label only, every text gets that label's score; without any, one half.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).distinct()
    order = F.xxhash64("id")
    chosen = stored(known.where("label = 0").orderBy(order, "id").limit(per_label).union(known.where("label = 1").orderBy(order, "id").limit(per_label)), "label-sample")
    # At most 2 * per_label short rows, so the broadcast is bounded.
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = stored(statistics(labelled, "id", "text", "label"), "quality-sample")
    kinds = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return Model({0.0: -20.0, 1.0: 20.0}[kinds[0]] if kinds else 0.0, ())
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(table)
    rules = [Rule(path) for path in sorted(set().union(*(tree_paths(tree.toDebugString) for tree in forest.trees)))]
    holds = F.expr(f"array({', '.join(f'CAST({rule.sql()} AS double)' for rule in rules)})")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60)
    fitted = lasso.fit(sample.select("label", array_to_vector(holds).alias("features")))
    weighted = (Rule(rule.conditions, float(weight)) for rule, weight in zip(rules, fitted.coefficients) if weight)
    return Model(float(fitted.intercept), tuple(weighted))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every whole text: the id column and ``score``, 0 to 1.

    Null texts count as empty; empty texts are judged by the rules like any
    other.  Repeated rows give repeated results, an empty table none; other
    columns are left out.
    """
    return statistics(docs, id_col, text_col).select(F.col("id").alias(id_col), F.expr(model.sql()).alias("score"))
