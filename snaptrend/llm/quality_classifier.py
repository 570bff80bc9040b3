"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each document becomes a short vector of transformed rates. Per class, the mean and a covariance shrunk
towards its diagonal are fitted; a document's evidence is the difference of the two log densities, from
Mahalanobis distances with Cholesky factors that are computed once. A logistic curve of one variable,
fitted on the same labelled rows, turns evidence into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = re.compile(r"[#*$%&|<>]")
DIGITS = re.compile(r"[0-9]")
STATISTICS = ("word_length", "shouted", "plain", "symbols", "exclaimed", "distinct", "fresh_triples", "digits", "commas", "stops")
# Rates of ordinary prose, and the number of words at which a text's own rates count as much as these. Short
# texts hold little evidence and so stay near ordinary prose.
ORDINARY = (5.5, 0.0, 0.85, 0.0, 0.0, 0.8, 1.0, 0.0, 0.05, 0.07)
PRIOR_WORDS = 12
# Share of the class covariance replaced by its diagonal, and the least variance of a statistic.
SHRINKAGE = 0.1
LEAST_VARIANCE = 1e-3
# Bins of the evidence from which the logistic curve is fitted.
BINS = 400


def statistics(text: str) -> list[float]:
    """The transformed statistics of one text; an empty text has those of ordinary prose."""
    words = text.split()
    n = len(words)
    sums = (
        sum(map(len, words)),
        sum(map(str.isupper, words)),
        sum(map(str.isalpha, words)),
        len(SYMBOLS.findall(text)),
        text.count("!"),
        len(set(words)),
        len(set(zip(words, words[1:], words[2:]))) + min(n, 2),
        len(DIGITS.findall(text)),
        text.count(","),
        text.count("."),
    )
    rates = [(x + PRIOR_WORDS * usual) / (n + PRIOR_WORDS) for x, usual in zip(sums, ORDINARY)]
    return [float(np.log1p(rates[0])), *(float(np.sqrt(r)) for r in rates[1:])]


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``statistics`` (array of doubles) of every row; null texts count as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["id", "statistics"])

    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(measure, f"id {kind}, statistics array<double>").withColumnRenamed("id", id_column)


@dataclass
class Density:
    """A normal density: mean, inverted Cholesky factor of the covariance, log determinant."""

    mean: np.ndarray
    whiten: np.ndarray
    log_det: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, shrinkage: float) -> Density:
        diagonal = np.diag(np.diag(covariance) + LEAST_VARIANCE)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + LEAST_VARIANCE * np.eye(len(mean)))
        return cls(mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum()))

    def log(self, x: np.ndarray) -> np.ndarray:
        return -0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(1) - 0.5 * self.log_det


@dataclass
class QualityModel:
    good: Density
    bad: Density
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, x: np.ndarray) -> np.ndarray:
        """Log density under good documents less that under bad ones, compressed so that far points stay comparable."""
        return np.arcsinh(self.good.log(x) - self.bad.log(x))

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(x) + self.shift, -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Model from ``labelled`` (statistics, quality 0 or 1; rows with another quality are left out).

    All rows count; only class means, covariances and a histogram of the evidence reach the driver. If a class has
    no rows, every document scores the share of good ones among the labelled, or 1 without any.
    """
    columns = [F.get("statistics", i).alias(name) for i, name in enumerate(STATISTICS)]
    rows = labelled.where("quality in (0, 1)").select("quality", *columns)
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    found = {
        r["quality"]: r
        for r in rows.groupBy("quality").agg(
            *[F.avg(a).alias(a) for a in STATISTICS], *[F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs]).collect()
    }
    if set(found) != {0, 1}:
        flat = Density(np.zeros(len(STATISTICS)), np.eye(len(STATISTICS)), 0.0)
        return QualityModel(flat, flat, slope=0.0, shift=-np.inf if 0 in found else np.inf)

    def density(row) -> Density:
        covariance = np.array([[row[f"{a}*{b}" if (a, b) in pairs else f"{b}*{a}"] for b in STATISTICS] for a in STATISTICS])
        return Density.of(np.array([row[a] for a in STATISTICS]), covariance, shrinkage)

    model = QualityModel(density(found[1]), density(found[0]))
    evidence = with_evidence(rows.select("quality", F.array(*STATISTICS).alias("statistics")), model)
    bins = evidence.groupBy("quality", F.round(F.col("evidence") * (BINS / 40)).alias("bin")).count().collect()
    x, y, w = (np.array(c, dtype=float) for c in zip(*((r["bin"] * 40 / BINS, r["quality"], r["count"]) for r in bins)))
    model.slope, model.shift = logistic_curve(x, y, w)
    return model


def logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and shift of the logistic regression of ``y`` on ``x``, by Newton's method with a small penalty."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - penalty * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta = beta + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def with_evidence(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` (with ``statistics``) and their ``evidence``."""
    return _applied(rows, model.evidence, "evidence")


def with_score(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` (with ``statistics``) and ``score``, the probability of good quality."""
    return _applied(rows, model.score, "score")


def _applied(rows: DataFrame, function, name: str) -> DataFrame:
    @F.pandas_udf("double")
    def apply(statistics):
        import pandas as pd

        return pd.Series(function(np.stack(statistics.to_numpy())) if len(statistics) else [], dtype="float64")

    return rows.withColumn(name, apply("statistics"))
