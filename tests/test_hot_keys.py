"""Results stay whole and right when one key holds a large share of the rows.

The tables here are generated with ``spark.range``; one customer, one array
and one order each hold about a third of all rows.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators import sequences as seq
from tillroll.plans import loyalty
from tillroll.sources.tables import rows_as_table

ROWS = 30_000


def test_hot_customer_first_purchase_and_favourite(spark):
    ids = spark.range(ROWS)
    purchases = ids.select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 500).cast("string"))).alias("customer_id"),
        F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 97).cast("int")).alias("order_date"),
        ((F.col("id") % 4) + 1).alias("product_id"),
    )
    menu = rows_as_table(spark, "menu", [(1, "a", 1), (2, "b", 2), (3, "c", 3), (4, "d", 4)])
    rows = purchases.collect()
    hot = [r for r in rows if r.customer_id == "HOT"]
    first_date = min(r.order_date for r in hot)
    want_first = sorted(r.product_id for r in hot if r.order_date == first_date)
    got_first = sorted(
        r.product_id
        for r in loyalty.first_purchase(purchases, menu).filter(F.col("customer_id") == "HOT").collect()
    )
    assert got_first == want_first
    counts = Counter(r.product_id for r in hot)
    best = max(counts.values())
    want_fav = sorted("abcd"[p - 1] for p, c in counts.items() if c == best)
    got_fav = sorted(
        r.product_name
        for r in loyalty.favourite_item(purchases, menu).filter(F.col("customer_id") == "HOT").collect()
    )
    assert got_fav == want_fav


def test_hot_array_sort_and_mode(spark):
    ids = spark.range(ROWS)
    table = ids.select(
        F.when(F.col("id") < ROWS // 3, F.lit(0)).otherwise(F.col("id") % 50 + 1).alias("seq_id"),
        ((F.col("id") * 7919) % 10).cast("int").alias("value"),
        F.col("id"),
    )
    # Dense positions per array, in id order.
    rows = sorted(table.collect(), key=lambda r: (r.seq_id, r.id))
    arrays: dict[int, list[int]] = {}
    for r in rows:
        arrays.setdefault(r.seq_id, []).append(r.value)
    fixed = [(sid, pos, v) for sid, arr in arrays.items() for pos, v in enumerate(arr)]
    seqs = spark.createDataFrame(fixed, "seq_id long, pos int, value int")
    got = {}
    for r in seq.seq_sort(seqs, run=1000).collect():
        got.setdefault(r.seq_id, {})[r.pos] = r.value
    assert [got[0][p] for p in range(len(arrays[0]))] == sorted(arrays[0])
    mode = seq.seq_mode(seqs).filter(F.col("seq_id") == 0).first()
    counts = Counter(arrays[0])
    assert mode.mode_count == max(counts.values())
