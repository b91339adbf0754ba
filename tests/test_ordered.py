"""Whole-table ordered scans against a brute-force pass in pandas."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelfwise.operators.ordered import forward_fill_table, global_row_number


def _table(spark, n=3000, seed=7):
    # Made-up rows: a hot key holding a third of the table as identical copies,
    # long null stretches and some keys with no value at all.
    rng = np.random.default_rng(seed)
    key = rng.integers(0, 50, n)
    key[: n // 3] = 17
    sub = rng.integers(0, 5, n)
    sub[: n // 3] = 2
    value = np.where(rng.random(n) < 0.7, None, rng.choice(["a", "b", "c"], n)).astype(object)
    value[: n // 3] = None
    value[(key >= 30) & (key < 35)] = None
    pdf = pd.DataFrame({"k": key.astype("int64"), "s": sub.astype("int64"), "v": value})
    return spark.createDataFrame(pdf, "k long, s long, v string"), pdf


def test_forward_fill_matches_a_sequential_pass(spark):
    df, pdf = _table(spark)
    got = forward_fill_table(df, "v", [F.col("k"), F.col("s"), F.col("v").asc_nulls_first()],
                             partitions=13).toPandas()
    ordered = pdf.sort_values(["k", "s", "v"], na_position="first", kind="mergesort")
    expected = ordered.assign(v=ordered["v"].ffill())
    key = ["k", "s", "v"]
    a = got.sort_values(key, na_position="first").reset_index(drop=True)
    b = expected.sort_values(key, na_position="first").reset_index(drop=True)
    assert len(a) == len(b)
    assert a.fillna("-").equals(b.fillna("-"))


def test_global_row_number_is_a_permutation_in_order(spark):
    df, pdf = _table(spark)
    got = global_row_number(df, [F.col("k"), F.col("s")], partitions=9).toPandas()
    assert sorted(got["row_number"]) == list(range(1, len(pdf) + 1))
    ranked = got.sort_values("row_number")
    keys = list(zip(ranked["k"], ranked["s"]))
    assert keys == sorted(keys)
