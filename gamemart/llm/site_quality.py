"""Document quality from a text classifier, corrected by what its site and section look like.

A logistic regression on simple text measures gives each document a probability of being good. The
probabilities of a site's documents, and of each section of a site, update Beta priors: a section
starts from its site's posterior, a site from the whole corpus, so sparse sites stay close to the
global rate. The strength of each prior comes from the spread between groups (empirical Bayes). A
document's own odds are then multiplied by its section's odds relative to the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.llm.tables import free_name, read_corpus_table, stage

TRAINING_ROWS = 20_000  # most labelled documents that the classifier is fitted on
BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?()-", b"!", b"#*$%&<>@^~=+_", b"|", bytes(range(128, 256)),
)
GROUP_OF = np.full(256, len(BYTE_GROUPS))
for _i, _group in enumerate(BYTE_GROUPS):
    GROUP_OF[list(_group)] = _i
SMALLEST = 1e-6


def text_measures(data: bytes) -> list[float]:
    """Shares of kinds of characters, word length, and how varied words and lines are."""
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    groups = np.bincount(GROUP_OF, weights=counts, minlength=len(BYTE_GROUPS) + 1) / max(1, len(data))
    words, lines = data.split(), data.split(b"\n")
    return [
        *np.sqrt(groups).tolist(), np.log1p(len(data)) / 10, np.log1p(len(data) / max(1, len(words))),
        len({*words}) / max(1, len(words)) * min(1.0, np.log1p(len(words)) / 7), len({*lines}) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised measures; `base` is the share of good documents in training."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base: float

    def probability(self, measures: np.ndarray) -> np.ndarray:
        x = (measures - self.center) / self.scale
        score = np.column_stack([np.ones(len(x)), x, x * x]) @ self.weights
        return 1 / (1 + np.exp(-np.clip(score, -14, 14)))


def fit_model(measures: np.ndarray, good: np.ndarray, ridge: float = 1.0, steps: int = 25) -> QualityModel:
    """Logistic regression on the measures and their squares, by Newton's method.

    Labels of one kind only, or none, give a model that returns their share for every text.
    """
    base = float(np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99))
    center, scale = (measures.mean(axis=0), measures.std(axis=0) + 1e-3) if len(good) else (np.zeros(measures.shape[1]), np.ones(measures.shape[1]))
    x = np.clip((measures - center) / scale, -1e3, 1e3)
    x = np.column_stack([np.ones(len(x)), x, x * x])
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(base / (1 - base))
    for _ in range(steps if 0 < good.sum() < len(good) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -14, 14)))
        slope = x.T @ (good - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return QualityModel(center, scale, weights, base)


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most `rows` labelled documents, chosen by a hash of their ids."""
    chosen = labels.select("doc_id", F.col("quality").cast("double").alias("good")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_measures(t) for t in texts], dtype=object)

    known = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    found = known.join(F.broadcast(chosen), "doc_id").select("good", measure("text").alias("m")).toPandas()  # `rows` short rows at most
    measures = np.array(found["m"].tolist(), dtype=float).reshape(len(found), len(text_measures(b"")))
    return fit_model(measures, found["good"].to_numpy())


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(SMALLEST), F.least(F.lit(1 - SMALLEST), p))
    return F.log(p / (1 - p))


def _prior_strength(groups: DataFrame, mean: str, n: str, s: str) -> float:
    """How many documents a prior is worth: few when groups differ widely, many when they agree.

    By moments: the spread of the groups' rates around `mean`, less what chance alone gives.
    """
    r = groups.agg(
        F.sum(F.col(n) * F.pow(F.col(s) / F.col(n) - F.col(mean), 2)).alias("spread"), F.sum(n).alias("n"), F.count(F.lit(1)).alias("groups"),
        F.sum(F.col(n) * F.col(mean) * (1 - F.col(mean))).alias("chance")).first()
    if not r["n"] or not r["chance"]:
        return 100.0
    within = r["chance"] / r["n"]
    between = max(0.0, r["spread"] / r["n"] - within * r["groups"] / r["n"])
    return float(min(10_000.0, max(1.0, within / max(between, 1e-9) - 1)))


def score_quality(docs: DataFrame, model: QualityModel, host: str = "source", section: str = "lang", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """`docs` with `p_document`, `p_site`, `p_section`, `p_good` and `kept`.

    `p_document` is the classifier's probability, `p_site` and `p_section` the posterior rates of the
    groups, `p_good` the combined probability; `kept` says whether it reaches `threshold`. Texts
    without words, NULL included, get `p_document` 0 and aren't kept. Documents without a host or
    section form groups of their own. Every row stays; columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def classify(texts: pd.Series) -> pd.Series:
        texts = [t or b"" for t in texts]
        if not texts:
            return pd.Series([], dtype=float)
        p = shared.value.probability(np.array([text_measures(t) for t in texts]))
        return pd.Series(np.where([not t.strip() for t in texts], 0.0, p))

    new = ["p_document", "p_site", "p_section", "p_good", "kept"]
    kept = [c for c in docs.columns if c.lower() not in new]
    h, g, n, total_p = (free_name(docs, c) for c in ("_host", "_section", "_n", "_sum"))
    keys = [F.coalesce(F.col(host), F.lit("")).alias(h), F.coalesce(F.col(section), F.lit("")).alias(g)]
    scored = docs.select(*kept, *keys, classify(F.col(text).cast("binary")).alias("p_document"))

    sections = stage(scored.groupBy(h, g).agg(F.count(F.lit(1)).alias(n), F.sum("p_document").alias(total_p)), "quality_sections")
    sites = sections.groupBy(h).agg(F.sum(n).alias("site_n"), F.sum(total_p).alias("site_sum"))
    total = sections.agg(F.sum(n), F.sum(total_p)).first()
    rate = F.lit((total[1] or 0.0) / max(1, total[0] or 0))
    strength = _prior_strength(sites.withColumn("mean", rate), "mean", "site_n", "site_sum")
    sites = sites.select(h, ((F.col("site_sum") + strength * rate) / (F.col("site_n") + strength)).alias("p_site"))
    both = sections.join(sites, h)
    strength = _prior_strength(both, "p_site", n, total_p)
    groups = both.withColumn("p_section", (F.col(total_p) + strength * F.col("p_site")) / (F.col(n) + strength))
    # the document's own evidence must not count twice, so its section is taken without it
    without = (F.col(total_p) - F.col("p_document") + strength * F.col("p_site")) / (F.col(n) - 1 + strength)
    odds = _logit(F.col("p_document")) + _logit(without) - _logit(rate)
    p_good = F.when(F.col("p_document") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0)
    return scored.join(groups, [h, g]).withColumn("p_good", p_good).withColumn("kept", F.col("p_good") >= threshold).select(*kept, *new)


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the posteriors of its source and of the source's section in its language."""
    documents = read_corpus_table(spark, folder, "documents")
    model = train_quality_model(documents, read_corpus_table(spark, folder, "labels"))
    return score_quality(documents, model).select("doc_id", "source", "lang", "p_document", "p_site", "p_section", "p_good", "kept")
