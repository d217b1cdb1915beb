"""Score documents for quality with a sparse ensemble of readable rules.

Shallow trees are grown on text statistics; every path in them is a rule such as
"few distinct words and many capitals".  A lasso-penalised logistic model keeps the
few rules that matter, and these are compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringback.llm.statistics import STATISTICS, text_statistics
from ringback.session import ensure_checkpoint_dir

TRAINING_ROWS = 50_000
TREES = 20
DEPTH = 3
PENALTY = 0.001


@dataclass(frozen=True)
class Rule:
    """Conditions (statistic, is above, threshold) that must all hold."""

    conditions: tuple[tuple[int, bool, float], ...]

    def column(self, statistics: Column) -> Column:
        tests = [statistics[i] > t if above else statistics[i] <= t for i, above, t in self.conditions]
        return reduce(lambda a, b: a & b, tests)

    def __str__(self) -> str:
        return " and ".join(f"{STATISTICS[i]} {'>' if above else '<='} {t:.4g}" for i, above, t in self.conditions)


@dataclass
class QualityModel:
    """A logistic score: an intercept plus the weights of the rules that hold."""

    intercept: float
    rules: list[tuple[Rule, float]] = field(default_factory=list)

    def score(self, statistics: Column) -> Column:
        """Chance of label 1, from 0 to 1, for an array of :data:`STATISTICS`."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[Rule]:
    """All paths from the root, whole and partial, of a tree as Spark describes it."""
    found, path = [], []
    for indent, feature, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", description, re.M):
        path = [*(p for p in path if p[0] < len(indent)), (len(indent), (int(feature), sign == ">", float(threshold)))]
        found.append(Rule(tuple(sorted({c for _, c in path}))))
    return found


def fit_quality(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``labelled`` (statistics, label 0/1).

    At most about ``max_rows`` rows, drawn evenly by a hash of their statistics, are used; rows with a
    null label are left out.  Without rows of both labels the score is the smoothed share of label 1.
    """
    labelled = labelled.where(F.col("label").isin(0, 1)).select("statistics", F.col("label").cast("double").alias("label"))
    n, good = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        share = ((good or 0) + 1) / (n + 2)
        return QualityModel(float(np.log(share / (1 - share))))
    part = F.pmod(F.xxhash64("statistics"), F.lit(1_000_000)) < int(1_000_000 * min(1, max_rows / n))
    rows = labelled.where(part).withColumn("features", array_to_vector("statistics")).cache()
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=11).fit(rows)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree.toDebugString)}, key=str)
    if not rules:
        rows.unpersist()
        return QualityModel(float(np.log(good / (n - good))))
    held = array_to_vector(F.array(*[r.column(F.col("statistics")).cast("double") for r in rules]))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50)
    model = lasso.fit(rows.select("label", held.alias("features")))
    rows.unpersist()
    return QualityModel(float(model.intercept), [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w])


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``(doc_id, held_out, score)`` for every row of ``docs``.

    The model learns from ``labels`` (doc_id, quality) of the documents that are not held out: those
    whose id, as text, has a CRC-32 that ``folds`` does not divide.  Empty and null texts are scored
    like others.  A null id is held out; repeated rows are scored each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))
    known = docs.select("doc_id", held_out.alias("held_out"), text_statistics("text").alias("statistics")).checkpoint()
    train = known.where(~F.col("held_out")).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    model = fit_quality(train)
    return known.select("doc_id", "held_out", model.score(F.col("statistics")).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, unchanged.

    The model learns from the documents that ``labels`` (doc_id, quality) marks 0 or 1.  Documents without a label
    are scored like all others, and so are null and empty texts and every one of repeated rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = labels.select("doc_id", F.col("quality").alias("label"))
    # Storing these few columns spares the fit from reading texts again, and costs less than a copy of all documents.
    train = docs.select("doc_id", text_statistics("text").alias("statistics")).join(marks, "doc_id").checkpoint()
    good = fit_quality(train).score(F.col("_statistics")) >= threshold
    return docs.withColumn("_statistics", text_statistics("text")).where(good).select(*[F.col(f"`{c}`") for c in docs.columns])
