"""Text scores against direct counts, and against held-out texts with known habits.

The texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language_model
from tillroll.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, learn boolean, words string, chunk long"


@pytest.fixture(scope="module")
def rows():
    """Texts in two languages whose words follow each other by habit, with odd ones among them."""
    draw = random.Random(6)
    words = [["".join(draw.choices(letters, k=draw.randint(2, 5))) for _ in range(300)] for letters in ("abcdef", "uvwxyz")]
    texts = []
    for number in range(900):
        own = words[number % 2]
        place, text = draw.randrange(300), []
        for _ in range(draw.randint(5, 60)):
            text.append(own[place])
            place = (place * 7 + draw.randrange(4)) % 300
        texts.append(" ".join(text))
    texts += [None, "", " \n", "Never seen Before", "ABC " * 20_000, texts[0], texts[0]]
    rows = [(i, t, i % 10 != 0) for i, t in enumerate(texts)]
    return rows + [(None, "uvw xyz", True), (2**60 + 1, "uvw xyz", None), (5, texts[5], True)]


@pytest.mark.parametrize("chunk_tokens,range_words", [(2**20, 2**21), (500, 300)])
def test_counts_and_base_scores_are_exact(spark, rows, monkeypatch, chunk_tokens, range_words):
    monkeypatch.setattr(language_model, "_RANGE_WORDS", range_words)
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", chunk_tokens)
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(t for _, text, learn in rows if learn for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    price = lambda t: math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1)))
    expected = sorted(
        (-1 if i is None else i, bool(learn), len(tokens(text)), sum(t in counts for t in tokens(text)), total,
         round(sum(map(price, tokens(text))), 4))
        for i, text, learn in rows
    )
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = score_texts(table, F.col("learn")).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:5], round(r[5], 4)) for r in found) == expected
    held_out = [r for r in found if not r.learned and r.n_tokens == r.n_known and r.n_tokens > 5]
    assert len(held_out) > 60
    # The words before a word tell a good deal about it.
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_probabilities_of_all_short_texts_add_up_to_less_than_one(spark):
    draw = random.Random(1)
    words = ["ab", "ba", "cc"]
    learned = [(i, " ".join(draw.choices(words, k=draw.randint(0, 2))), True, "", 0) for i in range(400)]
    texts = [" ".join(text) for size in range(5) for text in itertools.product(words, repeat=size)]
    table = spark.createDataFrame(learned + [(1000 + i, t, False, "", 0) for i, t in enumerate(texts)], SCHEMA)
    scores = [r.score for r in score_texts(table, F.col("learn")).collect() if not r.learned]
    assert len(scores) == len(texts)
    assert 0.8 < sum(10**score for score in scores) < 1


def test_without_learned_documents_nothing_is_known(spark):
    table = spark.createDataFrame([(1, "some words", False, "", 0)], SCHEMA)
    assert [tuple(r) for r in score_texts(table, F.col("learn")).collect()] == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_texts(table.limit(0), F.col("learn")).count() == 0


def test_workers_get_chunks_one_by_one(spark, monkeypatch):
    count_features = language_model._count_features

    def one_by_one(batches):
        def checked():
            for batch in batches:
                assert batch.num_rows == 1, f"{batch.num_rows} chunks at once"
                yield batch

        return count_features(checked())

    monkeypatch.setattr(language_model, "_count_features", one_by_one)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    # Each text fills a chunk of its own.
    texts = spark.range(3).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), 2**19).alias("text"))
    assert [r.n_tokens for r in score_texts(texts, F.lit(False)).collect()] == [2**19 + 1] * 3


def test_widened_weights_keep_their_values():
    halves = np.arange(2**16, dtype=np.uint16).view(np.float16)
    halves = halves[np.isfinite(halves)]
    assert language_model._widened(halves).tobytes() == halves.astype(np.float32).tobytes()
