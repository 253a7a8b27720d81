"""Language identification: the language family first, then the language within it.

A text becomes the frequencies of its letter sequences of one to three bytes,
hashed into a fixed number of columns.  Logistic regression tells the families
apart.  Inside a family one linear support vector machine for each pair of
languages decides between the two, and the language that wins most pairs is taken.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import checkpointed, corpus_table

UNDETERMINED = "und"
COLUMNS = 2048
# The models are fitted on about this many labelled documents of each language.
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_PARTITIONS = 4

# Language codes of each family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}

# Everything in ASCII that is not a letter separates words.
_TO_SPACE = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def letter_frequencies(text: str) -> np.ndarray:
    """Square roots of the shares that hashed letter sequences have in a text."""
    data = b" ".join(text.lower().encode("utf-8", "replace").translate(_TO_SPACE).split())
    codes = np.frombuffer(b" " + data + b" ", dtype=np.uint8).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(257) + codes[1:]
    triples = pairs[:-1] * np.uint32(257) + codes[2:]
    counts = np.zeros(COLUMNS, dtype=np.int64)
    for order, grams in enumerate((codes, pairs, triples)):
        mixed = (grams + np.uint32(order)) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(21), minlength=COLUMNS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Weights and intercepts: one column for each family, and one for each pair of languages."""

    families: list[str] = field(default_factory=list)
    family_weights: tuple[np.ndarray, np.ndarray] | None = None
    members: dict[str, list[str]] = field(default_factory=dict)
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """Language and certainty of each text."""
        known = [i for i, text in enumerate(texts) if self.families and has_letter(text)]
        found: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        for start in range(0, len(known), 512):
            rows = known[start : start + 512]
            features = np.array([letter_frequencies(texts[i]) for i in rows])
            for i, answer in zip(rows, self._decide(features)):
                found[i] = answer
        return found

    def _decide(self, features: np.ndarray) -> Iterator[tuple[str, float]]:
        if self.family_weights is None:
            chances = np.ones((len(features), 1))
        else:
            weights, intercepts = self.family_weights
            scores = features @ weights + intercepts
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
        margins = {pair: features @ weights + b for pair, (weights, b) in self.pairs.items()}
        for row, family in enumerate(chances.argmax(axis=1)):
            languages = self.members[self.families[family]]
            wins = dict.fromkeys(languages, 0)
            surest = dict.fromkeys(languages, 1.0)
            for pair in itertools.combinations(languages, 2):
                first = 1 / (1 + np.exp(-2 * margins[pair][row]))
                for language, chance in zip(pair, (first, 1 - first)):
                    wins[language] += chance >= 0.5
                    surest[language] = min(surest[language], chance)
            best = max(languages, key=lambda language: (wins[language], surest[language]))
            yield best, float(chances[row, family] * surest[best])


def train_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the models on ``labelled(doc_id, text, lang)``.

    Rows without language or letters teach nothing.  Of each language about
    ``sample_per_language`` documents are used, chosen by a hash of the id.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel()

    def features(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[[has_letter(t) for t in frame["text"]]]
            yield pd.DataFrame({"lang": frame["lang"], "features": [letter_frequencies(t) for t in frame["text"]]})

    share = F.lit(0.0)
    for language in languages:
        share = F.when(F.col("lang") == language, min(1.0, sample_per_language / counts[language])).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(2**20)) / 2**20
    sample = checkpointed(
        labelled.where(draw < share).select("text", "lang").mapInPandas(features, "lang string, features array<float>")
    ).coalesce(SAMPLE_PARTITIONS).select("lang", array_to_vector("features").alias("features"))
    seen = {r["lang"] for r in sample.select("lang").distinct().collect()}
    members: dict[str, list[str]] = {}
    for language in languages:
        if language in seen:
            members.setdefault(FAMILY_OF.get(language, language), []).append(language)
    model = LanguageModel(list(members), None, members)

    def labels(groups: Sequence[Sequence[str]]) -> Column:
        label = F.lit(None).cast("double")
        for number, group in enumerate(groups):
            label = F.when(F.col("lang").isin(list(group)), float(number)).otherwise(label)
        return label.alias("label")

    if len(members) > 1:
        rows = sample.select("features", labels(list(members.values())))
        fit = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=25, tol=1e-3).fit(rows)
        model.family_weights = (fit.coefficientMatrix.toArray().T, fit.interceptVector.toArray())
    for group in members.values():
        for second, first in ((b, a) for a, b in itertools.combinations(group, 2)):
            rows = sample.where(F.col("lang").isin(first, second)).select("features", labels([[second], [first]]))
            fit = LinearSVC(regParam=1e-4, maxIter=25, tol=1e-3).fit(rows)
            model.pairs[first, second] = (fit.coefficients.toArray(), fit.intercept)
    return model


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function: the text's ``lang_pred`` and ``score`` as a struct."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(model.predict(texts.tolist()), columns=["lang_pred", "score"])

    return identify


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``documents(doc_id, text)``.

    A text that is null or has no letter, and every text when the model has learned
    no language, gets ``und`` with score 0.  Whole texts are read; other columns
    are ignored and repeated rows are judged alike.
    """
    found = language_of(model)(F.col("text")).alias("found")
    return documents.select("doc_id", found).select("doc_id", "found.*")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the corpus, learned from two thirds of it and held out on the rest."""
    documents = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
