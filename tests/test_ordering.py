"""Distributed ordering helpers against brute force, including a hot key."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from retentia.functions.ordering import global_row_number, global_running_sum
from retentia.functions.quantiles import exact_quantiles


def test_row_number_and_running_sum_with_hot_key(spark):
    rng = np.random.default_rng(7)
    values = [int(v) for v in rng.integers(0, 50, 3000)]
    values[:1000] = [5] * 1000  # a third of the rows share one value
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = global_running_sum(df, [F.col("v").desc(), F.col("id").asc()], "v", "cum", rank_name="rn").toPandas()
    want = sorted(enumerate(values), key=lambda x: (-x[1], x[0]))
    ranks = {i: r + 1 for r, (i, _) in enumerate(want)}
    cums = np.cumsum([v for _, v in want])
    got = got.set_index("id")
    assert all(got.loc[i, "rn"] == ranks[i] for i in ranks)
    assert all(got.loc[i, "cum"] == cums[ranks[i] - 1] for i in ranks)
    rn = global_row_number(df, [F.col("v").asc(), F.col("id").asc()], "rn", partitions=5).toPandas()
    assert sorted(rn.rn) == list(range(1, 3001))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", i, float(x)) for i, x in enumerate(rng.normal(size=501))]
    rows += [("b", i, float(x)) for i, x in enumerate(rng.integers(0, 4, 40))]
    rows += [("b", 1000, None)]
    df = spark.createDataFrame(rows, "g string, id long, x double")
    targets = spark.createDataFrame([("a", 0.1), ("a", 0.75), ("b", 0.25), ("b", 0.9)], "g string, q double")
    got = {(r["g"], r["q"]): r["quantile_value"] for r in exact_quantiles(df, "g", "x", targets).collect()}
    assert len(got) == 4
    for (g, q), v in got.items():
        xs = np.array([x for gg, _, x in rows if gg == g and x is not None])
        assert np.isclose(v, np.quantile(xs, q), rtol=0, atol=1e-12)
    alone = exact_quantiles(df.where("g = 'b'"), None, "x", targets.where("g = 'b'").select("q")).collect()
    assert {r["q"]: r["quantile_value"] for r in alone} == {q: v for (g, q), v in got.items() if g == "b"}
