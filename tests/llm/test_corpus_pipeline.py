"""Stages of the corpus pipeline on repeated, id-less and unlabelled rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import drop_copies, drop_near_copies, keep_identified, mix, run

SCHEMA = "doc_id long, text string, lang string, source string"
LONG = " ".join(f"word{i}" for i in range(100))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, None, "a") for i, text in rows], SCHEMA)


def left(frame):
    return Counter((r.doc_id, r.text) for r in frame.collect())


@pytest.mark.parametrize("stage", [drop_copies, drop_near_copies])
def test_one_row_of_each_text_stays(spark, stage):
    rows = [
        (5, "x"), (5, "x"), (5, "y"), (None, "z"), (None, "z"), (None, "v"), (None, "u"), (9, "u"), (8, "u"),
        (None, None), (1, "t"),
    ]
    found = left(stage(spark, documents(spark, rows), ""))
    assert found == Counter([(5, "x"), (5, "y"), (None, "z"), (None, "v"), (8, "u"), (None, None), (1, "t")])


@pytest.mark.parametrize("stage", [drop_copies, drop_near_copies])
def test_smallest_of_unique_ids_stays(spark, stage):
    rows = [(9, "x"), (5, "x"), (7, "x"), (-2, "y"), (4, "z"), (3, LONG), (2, LONG)]
    found = left(stage(spark, documents(spark, rows), ""))
    assert found == Counter([(5, "x"), (-2, "y"), (4, "z"), (2, LONG)])


def test_near_copies_under_one_id_are_judged_by_text(spark):
    rows = [(3, LONG), (5, LONG + " more"), (5, "something else"), (None, LONG + " again")]
    found = left(drop_near_copies(spark, documents(spark, rows), ""))
    assert found == Counter([(3, LONG), (5, "something else")])


def test_mix_takes_each_row_for_itself(spark):
    rows = [(7, "a b"), (7, "a b"), (7, "c d e"), (None, "f g"), (None, "h"), (2, ""), (3, None)]
    found = left(mix(spark, documents(spark, rows), ""))
    # A single source is taken exactly once.
    assert found == Counter(row for row in rows if row[1])


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words"), (2, "12 !!"), (3, None), (None, "été"), (4, "слово")]
    found = left(keep_identified(spark, documents(spark, rows), ""))
    assert found == Counter([(1, "plain words"), (None, "été"), (4, "слово")])


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Repeated, missing and empty texts, and columns named like those that the stages use inside."""
    rows = [(i, f"{LONG} unlike{i} " * (i % 3 + 1), "en" if i % 2 else None, f"s{i % 4}") for i in range(30)]
    rows += [(3, "short text", "en", "s1"), (3, "short text", "en", "s1"), (None, None, None, None), (40, "", "de", "s2")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS _row", "2 AS _copy", "3 AS _found", "4 AS `_Group`")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    sequences = run(spark, str(tmp_path)).collect()
    assert all(len(s.token_ids) == 4 * sum(s.lengths) <= 4096 for s in sequences)
    assert {i for s in sequences for i in s.doc_ids} >= {3}
    assert run(spark, f"{tmp_path}/none").count() == 0
