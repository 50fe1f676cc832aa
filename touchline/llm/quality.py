"""Document quality by pairwise ranking.

A Bradley-Terry model learns one score per document from pairs in which a good document is
preferred to a bad one: the logistic loss of the difference of their features. Documents
are kept if their score is above a quantile of the scores of all labelled documents.

Each text is read once, for its features. Labels are joined to these few numbers, and the
model's scores are plain column expressions of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.sampling import bounded_rows

# Documents of each label that the model is fitted on, about.
TEXTS_PER_LABEL = 3000
PAIRS = 40_000
STEPS = 30
RIDGE = 1e-3
# The threshold's place among all ranks is off by at most one in so many.
QUANTILE_ACCURACY = 100_000
# The score that the threshold is put at.
CUT = 0.3

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_DIGITS, _SYMBOLS = bytes(range(48, 58)), b"!\"#$%&*+/<=>@[\\]^_`{|}~"


def features(text: str | None) -> list[float]:
    """Shares and rates that don't depend on the language or, mostly, on the length."""
    text = text or ""
    raw, words = text.encode("utf-8", "surrogatepass"), text.split()
    n_bytes, n_words = max(1, len(raw)), max(1, len(words))
    share = lambda kind: (len(raw) - len(raw.translate(None, kind))) / n_bytes
    upper, lower, symbols = share(_UPPER), share(_LOWER), share(_SYMBOLS)
    lines = text.split("\n")
    return [
        upper / (upper + lower + 0.01),
        symbols,
        min(1.0, 10 * symbols),
        share(_DIGITS),
        sum(map(eq, words, words[1:])) / n_words,
        1 - len(set(words)) / n_words,
        1 - len(set(lines)) / len(lines),
        min(20.0, len(text) / n_words) / 20,
        min(1.0, (text.count(".") + text.count(",")) / n_words),
        np.log1p(n_words) / 10,
    ]


@dataclass
class QualityRanker:
    """``weights`` rank documents by a linear score; ``slope`` and ``threshold`` map it to 0..1."""

    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    threshold: float
    slope: float

    def rank(self, features: Column) -> Column:
        """The linear score of an array of features."""
        terms = zip(self.weights.tolist(), self.centre.tolist(), self.scale.tolist(), strict=True)
        return sum(((features[k] - c) / s * w for k, (w, c, s) in enumerate(terms)), F.lit(0.0))

    def score(self, features: Column) -> Column:
        """0 to 1; CUT exactly at the threshold."""
        z = self.slope * (self.rank(features) - self.threshold) + float(np.log(CUT / (1 - CUT)))
        return 1 / (1 + F.exp(-F.greatest(F.least(z, F.lit(30.0)), F.lit(-30.0))))


def fit(rows: np.ndarray, labels: np.ndarray, quantile: float | None = None) -> QualityRanker:
    """Learn from pairs of one good (label 1) and one bad (label 0) row.

    Scores below the ``quantile`` of the fitted rows' scores are rejected; by default the
    share of bad rows. Without rows of both labels every document scores the same, above CUT.
    """
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    width = len(features(""))
    if not len(good) or not len(bad):
        return QualityRanker(np.zeros(width), np.zeros(width), np.ones(width), -1.0, 1.0)
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    x = (rows - centre) / scale
    rng = np.random.default_rng(0)
    gap = x[rng.choice(good, PAIRS)] - x[rng.choice(bad, PAIRS)]
    weights = np.zeros(width)
    for _ in range(STEPS):  # Newton steps of the logistic loss
        p = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ (p - 1) / PAIRS + RIDGE * weights
        curve = (gap * (p * (1 - p))[:, None]).T @ gap / PAIRS + RIDGE * np.eye(width)
        weights -= np.linalg.solve(curve, slope)
    ranked = x @ weights
    # The middle of the gap between the neighbours of the quantile.
    order, at = np.sort(ranked), int(round(len(ranked) * (len(bad) / len(ranked) if quantile is None else quantile)))
    at = min(max(at, 1), len(order) - 1)
    spread = np.median(ranked[good]) - np.median(ranked[bad])
    return QualityRanker(weights, centre, scale, (order[at - 1] + order[at]) / 2, 6 / max(spread, 1e-6))


def with_features(documents: DataFrame, text: str = "text", name: str = "features") -> DataFrame:
    """``documents`` and the features of each whole text; NULL counts as empty."""

    @F.pandas_udf("array<double>")
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    return documents.withColumn(name, read(F.col(text)))


def fit_on_sample(labelled: DataFrame, features: str = "features", label: str = "quality") -> QualityRanker:
    """A ranker fitted on a bounded sample of labelled features, with a threshold from all of them.

    ``labelled`` is read several times and should be a stored table. As many labelled rows are
    below the threshold as have label 0. Rows with another label are not used.
    """
    usable = labelled.select(F.col(features).alias("features"), F.col(label).alias("label")).where("label IN (0, 1)")
    sample = bounded_rows(usable, "label", TEXTS_PER_LABEL).orderBy("label", "features").toPandas()
    labels = sample["label"].to_numpy()
    ranker = fit(np.array(sample["features"].tolist()).reshape(len(sample), -1), labels)
    if len(set(labels)) == 2:
        ranks = usable.select("label", ranker.rank(F.col("features")).alias("rank"))
        total, below = ranks.agg(F.count("*"), F.count_if(F.col("label") == 0)).first()
        # The middle of the gap between the neighbours of the quantile.
        places = [(below - 0.5) / total, (below + 0.5) / total]
        ranker.threshold = float(np.mean(ranks.agg(F.percentile_approx("rank", places, QUANTILE_ACCURACY)).first()[0]))
    return ranker
