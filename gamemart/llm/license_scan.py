"""Find licence notices in texts with a trained paragraph classifier.

Paragraphs are read in windows of words. A logistic regression over sparse word 1- and 2-grams gives
each window a licence family or `unknown`; a second regression, fitted on windows held out from the
first, turns its margin into a calibrated probability that the window is a notice at all. Predictions
are then confirmed by comparison with the family's notices: enough of a notice's word pairs must
occur in the window. Notices that are wrapped over several lines are read in windows that run on
over line ends. Training and scoring run on Spark's DataFrame functions.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.llm.license_texts import FAMILIES
from gamemart.llm.tables import read_corpus_table

WINDOW, STEP = 40, 20  # words; a notice of up to 20 words lies whole in some window
PROSE_ROWS = 2000  # most paragraphs of the corpus that training takes as examples of `unknown`
LABELS = ("unknown", *FAMILIES)
CONFIRMED = 0.6  # share of a notice's word pairs that a window must hold
WORD = r"[^a-z0-9]+"
CUES = "licen[cs]e|copyright|rights|permission|redistribution|unauthorized|cc0"  # every notice holds one
LINES = 10  # most lines that a window runs over


def _words(text: str) -> list[str]:
    return [w for w in re.split(WORD, text.lower()) if w]


def _terms(words: Column) -> Column:
    """Word 1-grams and 2-grams."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def paragraph_windows(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with one row per window: `paragraph` (from 0), `first_word` and `words` in lower case.

    Windows of a long paragraph overlap. Paragraphs without letters or digits give no row.
    """
    lines = docs.select(*[c for c in docs.columns if c != text], F.posexplode(F.split(F.lower(F.col(text)), "\n")).alias("paragraph", "line"))
    split = lines.withColumn("all_words", F.filter(F.split("line", WORD), lambda w: w != "")).where(F.size("all_words") > 0).drop("line")
    last = F.greatest(F.size("all_words") - F.lit(WINDOW - STEP + 1), F.lit(0))
    starts = split.withColumn("first_word", F.explode(F.sequence(F.lit(0), F.floor(last / STEP).cast("int") * STEP, F.lit(STEP))))
    return starts.withColumn("words", F.slice("all_words", F.col("first_word") + 1, F.lit(WINDOW))).drop("all_words")


def _pairs(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def wrapped_windows(docs: DataFrame, text: str = "text") -> DataFrame:
    """Windows over line ends, with the columns of `paragraph_windows`; `paragraph` is the first line.

    One of two lines and one of up to WINDOW words start at each line whose end may lie inside a
    notice: the words around it are neighbours in one. Lines without letters or digits end a window.
    """
    others = [c for c in docs.columns if c != text]
    lines = F.transform(F.split(F.lower(F.col(text)), "\n"), lambda line: F.filter(F.split(line, WORD), lambda w: w != ""))
    cut = docs.where(F.lower(F.col(text)).rlike(CUES)).select(*others, lines.alias("lines"))
    joined = F.transform("lines", lambda line, i: F.struct(
        i.alias("paragraph"), F.concat_ws(" ", F.get(line, F.size(line) - 1), F.get(F.get("lines", i + 1), F.lit(0))).alias("across"),
        F.slice("lines", i + 1, F.lit(LINES)).alias("next")))
    inside = sorted({p for texts in FAMILIES.values() for t in texts for p in _pairs(t)})
    starts = cut.select(*others, F.explode(F.filter(joined, lambda x: x["across"].isin(inside))).alias("start"))
    blank = F.array_position(F.transform("start.next", lambda line: F.size(line)), 0).cast("int")
    block = F.when(blank > 0, F.slice("start.next", F.lit(1), F.greatest(blank - 1, F.lit(1)))).otherwise(F.col("start.next"))
    widths = F.array_distinct(F.transform(F.array(F.lit(2), F.lit(LINES)), lambda n: F.slice(F.flatten(F.slice(block, F.lit(1), n)), 1, WINDOW)))
    return starts.where(F.size(F.get("start.next", F.lit(0))) < WINDOW).select(
        *others, F.col("start.paragraph").alias("paragraph"), F.lit(0).alias("first_word"), F.explode(widths).alias("words"))


def _notices(seed: int = 0, copies: int = 30) -> list[tuple[float, list[str]]]:
    """(label, words): notices cut to windows, with words lost, other words around them, or both."""
    rng, out = random.Random(seed), []
    filler = [w for texts in FAMILIES.values() for t in texts for w in _words(t)]
    for label, texts in enumerate(FAMILIES.values(), 1):
        for text in texts:
            words = _words(text)
            for _ in range(copies):
                start = rng.randrange(max(1, len(words) - WINDOW // 2))
                own = [w for w in words[start:start + WINDOW] if rng.random() > 0.05]
                around = lambda: [rng.choice(filler)[::-1] for _ in range(rng.randrange(8))]
                out.append((float(label), (around() + own + around())[:WINDOW]))
    # loose words of notices in any order are no notice
    out += [(0.0, rng.sample(filler, rng.randint(3, WINDOW))) for _ in range(10 * copies)]
    return out


@dataclass(frozen=True)
class LicenseModel:
    """`families` scores windows; `notice` calibrates the margin of the best family over `unknown`."""

    families: PipelineModel
    notice: LogisticRegressionModel


def _with_margin(scored: DataFrame) -> DataFrame:
    scores = vector_to_array("scores")
    known = F.slice(scores, 2, len(LABELS) - 1)
    best = F.array_max(known)
    return scored.withColumn("family", F.element_at(F.array(*[F.lit(n) for n in LABELS[1:]]), F.array_position(known, best).cast("int"))) \
        .withColumn("margin", F.array(best - scores[0]))


def train_license_model(docs: DataFrame, text: str = "text", rows: int = PROSE_ROWS) -> LicenseModel:
    """Fit on notices and on at most `rows` paragraphs of `docs` that share little with any notice."""
    spark = docs.sparkSession
    prose = (
        paragraph_windows(docs.select(F.col(text).alias("text")).where("text is not null").orderBy(F.xxhash64("text")).limit(rows))
        .where(~F.array_join("words", " ").rlike(CUES)).orderBy(F.xxhash64("words")).limit(rows).select(F.lit(0.0).alias("label"), "words")
    )
    examples = spark.createDataFrame(_notices(), "label double, words array<string>").unionByName(prose)
    examples = examples.withColumn("terms", _terms(F.col("words"))).withColumn("held_out", F.pmod(F.xxhash64("words"), F.lit(5)) == 0).persist()
    stages = [
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=20_000, minDF=2.0),
        LogisticRegression(maxIter=40, regParam=1e-3, family="multinomial", rawPredictionCol="scores", probabilityCol="shares", predictionCol="best"),
    ]
    families = Pipeline(stages=stages).fit(examples.where("not held_out"))
    held_out = _with_margin(families.transform(examples.where("held_out"))).select((F.col("label") > 0).cast("double").alias("label"), array_to_vector("margin").alias("features"))
    notice = LogisticRegression(maxIter=40, regParam=1e-3).fit(held_out)
    examples.unpersist()
    return LicenseModel(families, notice)


def find_licenses(docs: DataFrame, model: LicenseModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """One row per notice found: the other columns of `docs`, and `paragraph`, `family`, `probability`,
    `similarity` and `first_word`.

    `probability` is the calibrated chance of a notice, at least `least`; `similarity` is the largest
    share of one of the family's notices (by word pairs) that the window holds. Overlapping windows
    of a paragraph may each report the notice. NULL and empty texts have none. Columns of `docs` with
    the name of a new column are left out.
    """
    new = {"paragraph", "family", "probability", "similarity", "first_word", "words", "terms", "features", "scores", "shares", "best", "margin", "line", "all_words"}
    kept = [c for c in docs.columns if c.lower() not in new and c != text]
    texts = docs.select(*kept, F.col(text))
    windows = paragraph_windows(texts, text).unionByName(wrapped_windows(texts, text)).withColumn("terms", _terms(F.col("words")))
    scored = _with_margin(model.families.transform(windows))
    slope, intercept = float(model.notice.coefficients[0]), float(model.notice.intercept)
    likely = scored.withColumn("probability", 1 / (1 + F.exp(-(slope * F.col("margin")[0] + intercept)))).where(F.col("probability") >= least)
    shares = F.lit(0.0)
    for family, notices in FAMILIES.items():
        share = lambda pairs: F.size(F.array_intersect("terms", F.array(*[F.lit(p) for p in pairs]))) / F.lit(min(len(pairs), WINDOW - STEP))
        pairs = [_pairs(t) for t in notices]
        shares = F.when(F.col("family") == family, F.greatest(*[share(p) for p in pairs])).otherwise(shares)
    confirmed = likely.withColumn("similarity", F.least(F.lit(1.0), shares)).where(F.col("similarity") >= CONFIRMED)
    return confirmed.select(*kept, "paragraph", "first_word", "family", "probability", "similarity")


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return find_licenses(documents, train_license_model(documents))
