"""Log probabilities of texts under a hashed maximum-entropy model of the corpus itself.

The next word is predicted in three steps: one of 32 classes, one of 32 slots in the
class, and a word of that cell by its frequency.  Classes and slots come from the
word's hash.  Both softmaxes add up weights of three hashed features: the word before,
the word before that (a skip), and the two together.

1.  Documents are read once and stored in chunks: the different words of a chunk as
    hashes, and its tokens as numbers of them.
2.  Word counts meet by ranges of the hash, so each task holds one slice of the
    vocabulary and answers every chunk.  No task or driver holds the vocabulary.
3.  At weights of zero the gradient is known without predicting anything: how often a
    class followed a feature, less how often it would have by chance.  Each weight makes
    one step along it, as far as its own count allows.
4.  Further rounds follow the gradient of the features' common factors, on an eighth of
    the documents that step 3 leaves out.
5.  Chunks meet the counts of their words and are scored in batches.
"""

from __future__ import annotations

import zlib
from collections.abc import Buffer, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table, stored
from tillroll.llm.words import mixed, word_hashes

# Classes, and slots in each class; a power of two.
CLASSES = 32
_CLASS_BITS = CLASSES.bit_length() - 1
# Features share this many rows of weights; a power of two.
BUCKET_BITS = 18
FEATURES = 3
# Added to the counts of a feature, in the proportions expected by chance.
SMOOTHING = 20
# Rounds for the features' factors, and one of how many documents they learn from.
ROUNDS = 3
TUNING_SHARE = 8
# A word that was never learned has the share of this many occurrences.
UNSEEN = 0.1

CHUNK_TOKENS = 2**19
# Texts and chunks go to Python workers in batches of about this size, so that a worker holds few at once.
_SENT_BYTES = "2m"
_RANGE_WORDS = 2**21
_BATCH = 2**13
_PART = 2**16
_END = np.uint64(1)
_CHUNK_SCHEMA = (
    "chunk long, ids binary, has_id binary, learn binary, lengths binary, tokens binary, words binary, counts binary"
)
_SCORE_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def _encode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as chunks of tokens; bytes of equal weight lie together, which compresses well."""
    first = TaskContext.get().partitionId() << 32
    held: list[tuple[int, bool, bool, np.ndarray]] = []

    def chunk(number: int) -> pd.DataFrame:
        ids, has_id, learn, texts = zip(*held)
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        counts = np.bincount(tokens[np.repeat(np.array(learn), lengths)], minlength=len(words))
        planes = tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T
        columns = (np.array(ids, np.int64), np.array(has_id), np.array(learn), lengths, planes, words, counts.astype("<u4"))
        return pd.DataFrame([(first + number, *[c.tobytes() for c in columns])], columns=_CHUNK_SCHEMA.split()[0::2])

    number = size = 0
    for frame in frames:
        for doc_id, has_id, learn, text in zip(frame["doc_id"], frame["has_id"], frame["learn"], frame["text"]):
            held.append((doc_id, has_id, learn, np.append(word_hashes(text), _END)))
            size += len(held[-1][-1])
            if size >= CHUNK_TOKENS:
                yield chunk(number)
                held, number, size = [], number + 1, 0
    if held:
        yield chunk(number)


def _by_range(ranges: int):
    """The words of each chunk cut into ranges of the hash."""
    borders = [(i << 64) // ranges for i in range(1, ranges)]

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for chunk, words, counts in zip(frame["chunk"], frame["words"], frame["counts"]):
                words, counts = np.frombuffer(words, np.uint64), np.frombuffer(counts, "<u4")
                at = np.searchsorted(words, np.array(borders, dtype=np.uint64))
                parts = zip(np.split(words, at), np.split(counts, at))
                rows = [(i, chunk, w.tobytes(), c.tobytes()) for i, (w, c) in enumerate(parts)]
                yield pd.DataFrame(rows, columns=["range", "chunk", "words", "counts"])

    return cut


def _cells(words: np.ndarray) -> np.ndarray:
    """Class and slot of each word, as one number."""
    return (words >> np.uint64(64 - 2 * _CLASS_BITS)).astype(np.int64)


def _count_range(parts: pd.DataFrame) -> pd.DataFrame:
    """Total counts for the words of each chunk in one range; sums of the range go with the first."""
    split = [np.frombuffer(words, np.uint64) for words in parts["words"]]
    words, place = np.unique(np.concatenate(split), return_inverse=True)
    counts = np.concatenate([np.frombuffer(c, "<u4") for c in parts["counts"]])
    totals = np.bincount(place, weights=counts, minlength=len(words)).astype(np.int64)
    answers = np.split(totals[place], np.cumsum([len(s) for s in split])[:-1])
    cells = np.bincount(_cells(words), weights=totals, minlength=CLASSES**2).astype(np.int64)
    nothing = [None] * (len(parts) - 1)
    return pd.DataFrame({
        "range": parts["range"], "chunk": parts["chunk"], "totals": [a.tobytes() for a in answers],
        "known": [np.count_nonzero(totals), *nothing], "cells": [cells.tolist(), *nothing],
    })


class Chunk(NamedTuple):
    """The documents of a chunk: flags, first tokens and lengths, and for each token its word's number and hash."""

    learn: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, learn: Buffer, lengths: Buffer, tokens: Buffer, words: Buffer) -> Chunk:
        sizes = np.frombuffer(lengths, np.int64)
        numbers = np.ascontiguousarray(np.frombuffer(tokens, np.uint8).reshape(4, -1).T).view("<u4").ravel()
        return cls(np.frombuffer(learn, bool), np.cumsum(sizes) - sizes, sizes, numbers, np.frombuffer(words, np.uint64))

    def tuning(self) -> np.ndarray:
        """Learned documents that are kept for the factors; equal texts are always on the same side."""
        sums = np.add.reduceat(mixed(self.words)[self.tokens], self.starts)
        return self.learn & (mixed(sums) % np.uint64(TUNING_SHARE) == 0)

    def features(self, documents: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For the tokens of some documents, in batches: their places, their cells, and the weight rows of both softmaxes."""
        words = self.words[self.tokens]
        first = np.zeros(len(words), dtype=bool)
        first[self.starts] = True
        chosen = np.flatnonzero(np.repeat(documents, self.lengths))
        for start in range(0, len(chosen), _BATCH):
            at = chosen[start : start + _BATCH]
            before = np.where(first[at], 0, words[at - 1])
            skipped = np.where(first[at] | first[at - 1], 0, words[at - 2])
            hashes = np.stack([mixed(before + np.uint64(2)), mixed(skipped + np.uint64(3)), mixed(mixed(before) + skipped)])
            cells = _cells(words[at])
            in_class = (hashes & np.uint64(2 ** (BUCKET_BITS - _CLASS_BITS) - 1)).astype(np.int64)
            yield at, cells, [
                (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
                (cells >> _CLASS_BITS) << (BUCKET_BITS - _CLASS_BITS) | in_class,
            ]


def _read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    """Chunks one by one, without a copy of the batch that brings them."""
    for batch in batches:
        for row in zip(*[batch.column(name) for name in _TOKEN_COLUMNS]):
            yield Chunk.read(*[value.as_buffer() for value in row])


_TOKEN_COLUMNS = ["learn", "lengths", "tokens", "words"]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each class and slot followed each feature, in compressed parts."""
    counts = np.zeros((2, CLASSES << BUCKET_BITS), dtype=np.uint32)
    for chunk in _read_chunks(batches):
        for _, cells, rows in chunk.features(chunk.learn & ~chunk.tuning()):
            for table, outcome in enumerate((cells >> _CLASS_BITS, cells % CLASSES)):
                for feature in rows[table]:
                    np.add.at(counts[table], feature * CLASSES + outcome, np.uint32(1))
    parts = counts.reshape(-1, _PART)
    for part in np.flatnonzero(parts.any(axis=1)).tolist():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [zlib.compress(parts[part], 1)]})


def _first_step(chances: np.ndarray):
    """Weights from the added-up counts of each part.

    ``chances`` has the share of each outcome by chance: a row for the classes, then
    one for the slots of every class.
    """
    rows = _PART // CLASSES
    in_class = 2 ** (BUCKET_BITS - _CLASS_BITS)

    def weights(part: int, counts: np.ndarray) -> pd.DataFrame:
        counts = counts.reshape(rows, CLASSES)
        bucket = part * rows + np.arange(rows)
        chance = chances[np.where(bucket >> BUCKET_BITS, 1 + (bucket % 2**BUCKET_BITS) // in_class, 0)]
        expected = counts.sum(axis=1, keepdims=True) * chance
        step = np.log((counts + SMOOTHING * chance) / (expected + SMOOTHING * chance))
        return pd.DataFrame({"part": [part], "weights": [step.astype(np.float16).tobytes()]})

    def add_up(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, np.empty(0)
        for frame in frames:
            for part, counts in zip(frame["part"], frame["counts"]):
                counts = np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.int64)
                if part != current:
                    if current is not None:
                        yield weights(current, total)
                    current, total = part, counts
                else:
                    total += counts
        if current is not None:
            yield weights(current, total)

    return add_up


def _widened(halves: np.ndarray) -> np.ndarray:
    """Finite float16 numbers as float32: the same values as ``astype`` gives, in half the time.

    Sign, exponent and fraction move to their places; the factor makes up for the other exponent bias.
    """
    bits = halves.view(np.int16).astype(np.int32)
    bits <<= 13
    bits &= ~0x70001FFF
    numbers = bits.view(np.float32)
    numbers *= np.float32(2.0**112)
    return numbers


class Model(NamedTuple):
    """Log chances of the outcomes, the weights of both softmaxes as sent to all workers, and each feature's factor."""

    bias: np.ndarray
    weights: Broadcast
    factors: np.ndarray

    def predict(
        self, cells: np.ndarray, rows: list[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For both softmaxes: the outcomes, the log probabilities of all outcomes, and the weights used."""
        classes = cells >> _CLASS_BITS
        for table, (outcome, bias) in enumerate(((classes, self.bias[:1]), (cells % CLASSES, self.bias[1 + classes]))):
            used = _widened(self.weights.value[table].take(rows[table], axis=0))
            scores = bias + np.tensordot(self.factors[table], used, axes=1)
            scores -= scores.max(axis=1, keepdims=True)
            yield table, outcome, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)), used


def _slopes(model: Model):
    """Gradient and curvature of the log probability by the factors, over the tuning documents."""

    def slopes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + FEATURES, FEATURES))
        for chunk in _read_chunks(batches):
            for _, cells, rows in chunk.features(chunk.tuning()):
                for table, outcome, logs, used in model.predict(cells, rows):
                    weighted = np.exp(logs) * used
                    mean = weighted.sum(axis=2)
                    total[table, 0] += (used[:, np.arange(len(outcome)), outcome] - mean).sum(axis=1)
                    total[table, 1:] += weighted.reshape(FEATURES, -1) @ used.reshape(FEATURES, -1).T - mean @ mean.T
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(total.size), pa.int32()), "value": total.ravel()})

    return slopes


def _train(chunks: DataFrame, cells: np.ndarray) -> Model:
    """Fit the model; ``cells`` has the learned tokens of every class and slot."""
    context = chunks.sparkSession.sparkContext
    cells = cells.reshape(CLASSES, CLASSES) + 0.5
    chances = np.vstack([cells.sum(axis=1) / cells.sum(), cells / cells.sum(axis=1, keepdims=True)])
    weights = np.zeros((2 * CLASSES << BUCKET_BITS) // _PART * _PART, dtype=np.float16).reshape(-1, _PART)
    tokens = chunks.select(*_TOKEN_COLUMNS)
    for row in (
        # A task sends its whole table of counts, so there are no more tasks than cores.
        tokens.coalesce(context.defaultParallelism).mapInArrow(_count_features, "part int, counts binary")
        .repartition("part").sortWithinPartitions("part")
        .mapInPandas(_first_step(chances), "part int, weights binary").toLocalIterator()
    ):
        weights[row["part"]] = np.frombuffer(row["weights"], np.float16)
    model = Model(
        np.log(chances).astype(np.float32), context.broadcast(weights.reshape(2, -1, CLASSES)),
        np.full((2, FEATURES), 1 / FEATURES, dtype=np.float32),
    )
    for _ in range(ROUNDS):
        sums = np.zeros((2, 1 + FEATURES, FEATURES))
        for row in tokens.mapInArrow(_slopes(model), "cell int, value double").groupBy("cell").agg(
            F.sum("value").alias("value")
        ).collect():
            sums.ravel()[row["cell"]] = row["value"]
        steps = [np.linalg.solve(table[1:] + np.eye(FEATURES), table[0]) for table in sums]
        model = model._replace(factors=np.clip(model.factors + np.array(steps), 0, 1).astype(np.float32))
    return model


def _score(model: Model, learned: int, known: int, cells: np.ndarray):
    """Scores of the documents in one chunk, given the total counts of its words."""
    unseen = UNSEEN / (learned + UNSEEN * (known + 1))

    def score(chunks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = chunks.iloc[0]
        chunk = Chunk.read(*row[_TOKEN_COLUMNS])
        totals = np.concatenate([np.frombuffer(t, np.int64) for t in answers.sort_values("range")["totals"]])
        seen = totals > 0
        base = np.log10((totals + UNSEEN) / (learned + UNSEEN * (known + 1)))
        share = np.where(seen, np.log10(np.maximum(totals, 1) / np.maximum(cells[_cells(chunk.words)], 1)), np.log10(unseen))
        in_context = np.full(len(chunk.tokens), np.log10(max(1 - unseen, unseen)))
        for at, in_cells, rows in chunk.features(np.ones(len(chunk.lengths), dtype=bool)):
            for _, outcome, logs, _ in model.predict(in_cells, rows):
                in_context[at] += logs[np.arange(len(outcome)), outcome] / np.log(10)
        by_document = lambda values: np.add.reduceat(values, chunk.starts)
        return pd.DataFrame({
            "doc_id": pd.arrays.IntegerArray(np.frombuffer(row["ids"], np.int64).copy(), ~np.frombuffer(row["has_id"], bool)),
            "learned": chunk.learn, "n_tokens": chunk.lengths, "n_known": by_document(seen[chunk.tokens].astype(np.int64)),
            "base_score": by_document(base[chunk.tokens]),
            "score": by_document(share[chunk.tokens] + np.where(seen[chunk.tokens], in_context, 0)),
        })

    return score


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Log probabilities of all ``documents(doc_id, text)`` under a model of those where ``learn`` is true.

    Letters A-Z count as lower case.  A document's tokens are its words and one end.
    Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``: the
    tokens, those that occur in learned documents, the number of all learned tokens, and
    two log10 probabilities of the text.  ``base_score`` knows how often each word
    occurs; ``score`` also looks at the words before it.  Both price a word that was
    never learned alike.

    Null texts are empty; a null ``learn`` is false.  Repeated rows and rows without id
    are documents of their own; other columns are ignored, and an empty table gives an
    empty result.

    The session keeps the limit of ``_SENT_BYTES`` for batches, since the result is
    worked out when it is read.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _SENT_BYTES)
    chunks = stored(
        documents.select(
            F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.isnotnull("doc_id").alias("has_id"),
            F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce("text", F.lit("")).alias("text"),
        ).mapInPandas(_encode, _CHUNK_SCHEMA)
    )
    words = chunks.agg(F.coalesce(F.sum(F.octet_length("words") / 8), F.lit(0))).first()[0]
    answers = stored(
        chunks.select("chunk", "words", "counts")
        .mapInPandas(_by_range(1 + int(words) // _RANGE_WORDS), "range int, chunk long, words binary, counts binary")
        .groupBy("range").applyInPandas(_count_range, "range int, chunk long, totals binary, known long, cells array<long>")
    )
    known = answers.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    cells = np.zeros(CLASSES**2, dtype=np.int64)
    for row in answers.select(F.posexplode("cells")).groupBy("pos").agg(F.sum("col").alias("tokens")).collect():
        cells[row["pos"]] = row["tokens"]
    learned = int(cells.sum())
    model = _train(chunks, cells)
    return (
        chunks.groupBy("chunk").cogroup(answers.select("range", F.col("chunk").alias("chunk_"), "totals").groupBy("chunk_"))
        .applyInPandas(_score(model, learned, known, cells), _SCORE_SCHEMA)
        .select("doc_id", "learned", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"), "base_score", "score")
    )


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole corpus, learned from nine tenths of it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(corpus_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
