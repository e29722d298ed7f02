"""Document quality by regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.vectorised import vectorised

STATISTICS = ("log words", "log word length", "upper case", "digits", "symbols", "punctuation",
              "distinct words", "distinct word pairs", "repeated lines", "words a line")
#: Part of each class covariance that is replaced by the pooled variances.
SHRINKAGE = 0.1
_FLOOR = 1e-4

_UPPER = np.arange(ord("A"), ord("Z") + 1)
_DIGITS = np.arange(ord("0"), ord("9") + 1)
_SYMBOLS = np.frombuffer(b"#*$%&|<>=@\\^_`{}~", np.uint8)
_PUNCTUATION = np.frombuffer(b"!?.,;:'\"-()[]/+", np.uint8)


#: Ordinary prose that each text is filled up with, so that chance says little about short ones:
#: characters with the usual shares, words of the usual length, and lines without repeats.
_PROSE_CHARS, _PROSE_WORDS, _PROSE_LINES = 200, 30, 10
_USUAL = {"upper": 0.015, "digits": 0.001, "symbols": 0.0, "punctuation": 0.025, "word": 5.3}


def _describe(text: bytes | None) -> list[float]:
    """Statistics of one text, transformed so that their spread is alike at any text length."""
    text = text or b""
    words = text.split()
    n = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [x for x in text.split(b"\n") if x.strip()]

    def share(of: np.ndarray, usual: str) -> float:
        return np.sqrt((counts[of].sum() + _PROSE_CHARS * _USUAL[usual]) / (len(text) + _PROSE_CHARS))

    def distinct(items: int, different: int) -> float:
        return np.log(different + _PROSE_WORDS) / np.log(items + _PROSE_WORDS)

    return [
        np.log(n + _PROSE_WORDS),
        np.log((sum(map(len, words)) + _PROSE_WORDS * _USUAL["word"]) / (n + _PROSE_WORDS)),
        share(_UPPER, "upper"), share(_DIGITS, "digits"), share(_SYMBOLS, "symbols"),
        share(_PUNCTUATION, "punctuation"),
        distinct(n, len(set(words))),
        distinct(max(0, n - 1), len(set(zip(words, words[1:])))),
        np.sqrt((len(lines) - len(set(lines))) / (len(lines) + _PROSE_LINES)),
        np.log((n + _PROSE_WORDS) / (len(lines) + 1)),
    ]


@vectorised("array<double>")
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([_describe(t) for t in texts], dtype=object)


def statistics(text: Column) -> Column:
    """The transformed statistics (``STATISTICS``) of a whole text; null counts as empty."""
    return _statistics(text.cast("binary"))


@dataclass
class QualityModel:
    """Per class (0, 1): log prior, mean and inverse Cholesky factor of the covariance."""

    log_prior: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        density = []
        for prior, mean, whiten in zip(self.log_prior, self.means, self.whiteners):
            distance = np.square((x - mean) @ whiten.T).sum(axis=1)
            density.append(prior - distance / 2 + np.log(np.diag(whiten)).sum())
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))

    def score(self, stats: Column) -> Column:
        """Probability of label 1, from the column ``statistics`` gives."""
        @F.pandas_udf("double")
        def scored(x: pd.Series) -> pd.Series:
            return pd.Series(self.scores(np.stack(x.to_list())) if len(x) else [], dtype=float)

        return scored(stats)


def _moments(batches):
    """Sums of 1, x and x x' per label over a partition, one row per entry."""
    d = len(STATISTICS)
    sums = np.zeros((2, 1 + d + d * d))
    for batch in batches:
        for label, rows in batch.groupby("label")["stats"]:
            x = np.stack(rows.to_list())
            sums[int(label)] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
    for label in (0, 1):
        yield pd.DataFrame({"label": label, "entry": range(sums.shape[1]), "total": sums[label]})


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fits on all rows of (stats array<double>, label 0 or 1); rows with another label are ignored.

    Only the sums of counts, means and products reach the driver. A class without rows gets the
    pooled mean and a prior of half a row, so a model always exists; without any rows all
    documents score 0.5.
    """
    d = len(STATISTICS)
    sums = np.zeros((2, 1 + d + d * d))
    found = (labelled.where("label in (0, 1)").selectExpr("cast(label as int) label", "stats")
             .mapInPandas(_moments, "label int, entry int, total double")
             .groupBy("label", "entry").agg(F.sum("total").alias("total")).collect())
    for row in found:
        sums[row.label, row.entry] = row.total
    n, first, second = sums[:, 0], sums[:, 1:d + 1], sums[:, d + 1:].reshape(2, d, d)
    pooled_mean = first.sum(axis=0) / max(1, n.sum())
    means = np.where(n[:, None] > 0, first / np.maximum(1, n)[:, None], pooled_mean)
    scatter = second - n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = np.diag(np.diag(scatter.sum(axis=0)) / max(1, n.sum()) + _FLOOR)
    whiteners = []
    for k in (0, 1):
        own = scatter[k] / n[k] if n[k] else pooled
        whiteners.append(np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled)))
    return QualityModel(np.log(n + 0.5), means, np.stack(whiteners))
