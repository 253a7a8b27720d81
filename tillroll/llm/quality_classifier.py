"""Quality scores from regularised quadratic discriminant analysis of document statistics.

Each document becomes a few transformed statistics of its words and characters.
For both label values a Gaussian is fitted, with its covariance shrunk towards the
diagonal of the pooled one.  The score comes from the difference of the two log
densities, worked out with Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.llm.frames import corpus_table, stored
from tillroll.llm.words import word_hashes

# Weight of the pooled variances in each class covariance, and a floor for them.
SHRINKAGE = 0.2
VARIANCE_FLOOR = 1e-4
# From this score on a document is predicted to be good.
GOOD_FROM = 0.3

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LOWER = (_CODES >= 97) & (_CODES <= 122) | (_CODES > 127)
_DIGITS = (_CODES >= 48) & (_CODES <= 57)
_STOPS = np.isin(_CODES, [ord(c) for c in ".,;:"])
_SHOUTS = np.isin(_CODES, [ord(c) for c in "!?"])
_SYMBOLS = np.isin(_CODES, [ord(c) for c in "#*$%&|<>@^~={}[]\\"])
N_STATISTICS = 10


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of one text; an empty one has the values of no words at all."""
    text = text or ""
    characters = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    words = word_hashes(text)
    n_words, n_lines = max(len(words), 1), characters[10] + 1
    per_word = lambda kind: np.log1p(10 * characters[kind].sum() / n_words)
    letters = max(characters[_UPPER].sum() + characters[_LOWER].sum(), 1)
    return np.array([
        np.log1p(len(words)),
        np.sqrt(letters / n_words),
        per_word(_STOPS),
        per_word(_SHOUTS),
        per_word(_SYMBOLS),
        np.log1p(100 * characters[_DIGITS].sum() / letters),
        np.sqrt(characters[_UPPER].sum() / letters),
        np.log1p(100 * np.count_nonzero(words[1:] == words[:-1]) / n_words),
        len(np.unique(words)) / n_words**0.9,
        np.log1p(len(words) / n_lines),
    ])


@dataclass
class QualityModel:
    """Prior log odds and, for each class, mean, inverse Cholesky factor and log determinant."""

    log_odds: float
    classes: list[tuple[np.ndarray, np.ndarray, float]]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        if not self.classes:
            return np.full(len(rows), 1 / (1 + np.exp(-self.log_odds)))
        densities = [
            -0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1) - 0.5 * log_determinant
            for mean, factor, log_determinant in self.classes
        ]
        return 1 / (1 + np.exp(-np.clip(densities[1] - densities[0] + self.log_odds, -500, 500)))


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A column function: the transformed statistics of a text."""
    for texts in batches:
        yield pd.Series([statistics(text) for text in texts])


def fit_quality(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit both classes on all rows of ``labelled(text, quality)``; quality is 0 or 1."""
    measured = labelled.select(text_statistics("text").alias("statistics"), "quality")
    return fit_statistics(measured, shrinkage)


def fit_statistics(measured: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit both classes on all rows of ``measured(statistics, quality)``.

    Counts, sums and products are added up in parallel, so only their totals reach
    the driver.  Without examples of both classes every score is the share of good
    ones, one half without any example.
    """

    def moments(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for quality, measures in frame.groupby("quality")["statistics"]:
                rows = np.array([[1.0, *values] for values in measures])
                sums = (rows.T @ rows).ravel()
                yield pd.DataFrame({"quality": int(quality), "cell": np.arange(len(sums)), "value": sums})

    width = N_STATISTICS + 1
    totals = np.zeros((2, width * width))
    for row in (
        measured.select("statistics", "quality").where("quality in (0, 1)")
        .mapInPandas(moments, "quality int, cell int, value double")
        .groupBy("quality", "cell").agg(F.sum("value").alias("value")).collect()
    ):
        totals[row["quality"], row["cell"]] = row["value"]
    tables = totals.reshape(2, width, width)
    counts = tables[:, 0, 0]
    if counts.min() < 2:
        return QualityModel(float(np.log((counts[1] + 1) / (counts[0] + 1))), [])
    means = tables[:, 0, 1:] / counts[:, None, None].reshape(2, 1)
    spreads = tables[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.diag(np.diagonal(np.tensordot(counts / counts.sum(), spreads, axes=1)) + VARIANCE_FLOOR)
    classes = []
    for mean, spread in zip(means, spreads):
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled)
        classes.append((mean, np.linalg.inv(factor), 2 * float(np.log(np.diagonal(factor)).sum())))
    return QualityModel(float(np.log(counts[1] / counts[0])), classes)


def quality_score(model: QualityModel) -> Callable[[Column], Column]:
    """A column function: the score of a text's statistics, from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for measures in batches:
            yield pd.Series(model.scores(np.array([*measures]).reshape(-1, N_STATISTICS)))

    return score


def _scored(measured: DataFrame, model: QualityModel) -> DataFrame:
    scored = measured.select("doc_id", quality_score(model)(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``documents(doc_id, text)``.

    Null texts are scored as empty ones; other columns are ignored, repeated rows
    get equal scores, and an empty table gives an empty result.
    """
    return _scored(documents.select("doc_id", text_statistics("text").alias("statistics")), model)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole corpus, learned from four fifths of the labels.

    Each text is read once; labels meet its statistics, not the text.
    """
    documents = corpus_table(spark, data_dir, "documents")
    measured = stored(documents.select("doc_id", text_statistics("text").alias("statistics")))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = corpus_table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out)
    model = fit_statistics(measured.join(labels, "doc_id"))
    return _scored(measured, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
