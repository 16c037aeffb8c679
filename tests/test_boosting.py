"""Trees of many models grown together: accuracy, independence, and odd groups."""

import numpy as np
from pyspark.sql import functions as F

from payscope.config import BoostSetting
from payscope.operators.boosting import Fit, fit_trees, scored

SETTING = BoostSetting("test", 60, 0.2, 3, 0.9, 2)


def columns():
    return {n: F.col(n) for n in ("a", "b", "c")}


def rows(spark, n=600):
    """Made-up rows: two groups follow different rules, a third has one row."""
    rng = np.random.default_rng(5)
    x = rng.random((n, 3)).round(3)
    y = np.where(np.arange(n) % 2 == 0, 10 * (x[:, 0] > 0.5) + 5 * x[:, 1], 3 - 8 * x[:, 2])
    data = [(str(i), "even" if i % 2 == 0 else "odd", *map(float, x[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(data + [("z", "lonely", 0.0, 0.0, 0.0, 7.0)], "id string, g string, a double, b double, c double, y double")


def fits(*groups):
    return [Fit(g, g, ["a", "b", "c"], SETTING, F.lit(True)) for g in groups]


def test_models_learn_their_own_group(spark):
    df = rows(spark).cache()
    models = fit_trees(df, fits("even", "odd", "lonely", "missing"), columns(), "g", "id", "y")
    assert sorted(models) == ["even", "lonely", "odd"]
    out = scored(df, models, F.col("g"), columns()).groupBy("g").agg(
        F.sum((F.col("raw_score") - F.col("y")) ** 2).alias("sse"), (F.var_pop("y") * F.count("y")).alias("sst")).collect()
    by_group = {r.g: r for r in out}
    assert by_group["lonely"].sse < 1e-9
    assert all(1 - by_group[g].sse / by_group[g].sst > 0.95 for g in ("even", "odd"))
    assert models["odd"].importance.argmax() == 2 and abs(models["even"].importance.sum() - 1) < 1e-9


def test_spread_rows_give_the_same_trees(spark):
    df = rows(spark, 120)
    few = [f._replace(setting=BoostSetting("few", 12, 0.3, 3, 0.9, 2)) for f in (*fits("even", "odd"), Fit("part", "odd", ["b", "c"], SETTING, F.col("a") < 0.7))]
    held = fit_trees(df, few, columns(), "g", "id", "y")
    spread = fit_trees(df, few, columns(), "g", "id", "y", held_rows=30)
    x = np.random.default_rng(1).random((50, 3))
    for name, trees in held.items():
        assert np.allclose(trees.predict(x[:, :len(trees.features)]), spread[name].predict(x[:, :len(trees.features)]))


def test_only_training_rows_count(spark):
    df = rows(spark, 200)
    known = F.col("a") < 0.5
    fit = Fit("low", "even", ["a", "b"], SETTING, known)
    low = fit_trees(df, [fit], columns(), "g", "id", "y")["low"]
    again = fit_trees(df.withColumn("y", F.when(known, F.col("y")).otherwise(1e6)), [fit], columns(), "g", "id", "y")["low"]
    assert low.base == again.base and np.allclose(low.value, again.value)
