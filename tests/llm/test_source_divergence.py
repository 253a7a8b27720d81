"""Comparison of sources against a plain calculation over every pair of sources.

The texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm.source_divergence import priced_products, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {code: code + 32 for code in range(65, 91)}


def plain_divergence(rows, least_documents):
    """The same result from loops over all terms and pairs."""
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(UPPER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    result = set()
    for lang, documents in spread.items():
        kept = {t for t, n in documents.items() if n >= least_documents}
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def probabilities(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: probabilities(c) for s, c in groups.items()}
        q = probabilities(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(o, sum(differ(p[s][t], p[o][t]) for t in kept)) for o in groups if o != s]
            marks = [(t, differ(p[s][t], q[t])) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items, last in (("pair", pairs, None), ("term", marks, 10)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:last]
                result |= {(lang, s, part, item, value, n + 1) for n, (item, value) in enumerate(ranked)}
    return result


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdéÉß", k=draw.randint(1, 3))) for _ in range(90)]
    texts = []
    for number in range(240):
        start = draw.randrange(60)
        text = draw.choice([" ", "-", "7\n"]).join(draw.choices(words[start : start + 30], k=draw.randint(0, 60)))
        texts.append((text.upper() if number % 5 == 0 else text, draw.choice(["en", "en", "de", None]),
                      draw.choice(["a", "b", "c", "ü", None])))
    texts += [texts[3]] * 20  # repeated rows all count
    return texts + [(None, "en", "silent"), ("Alone", "fr", "x"), (None, "fr", "y"), ("word " * 30_000, "en", "a")]


def test_agrees_with_loops_over_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr(
        "*", "1 AS value", "'x' AS term", "'y' AS number", "0 AS rank"  # names that the operator uses inside
    )
    for least in (10, 1):
        found = source_divergence(table, least).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == plain_divergence(rows, least)


def test_products_are_exact_for_any_levels():
    draw = np.random.default_rng(5)
    for top in (3, 10**9):
        one, other = draw.integers(1, top, (300, 7)), draw.integers(1, top, (300, 3))
        p, q = one[:, :, None], other[:, None, :]
        assert (priced_products(one, other) == ((p - q) ** 2 // (p + q)).sum(axis=0)).all()


def test_empty_table_gives_nothing(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
