"""Per-position archetype clusters and pay models.

Every position is modelled on its own: archetypes by MLlib's k-means, pay by
boosted trees (``payscope.operators.boosting``). Group statistics (means,
deviations, cluster pay ranks) are ``groupBy`` aggregations joined back with a
broadcast of one row per position or cluster.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.config import (
    ARCHETYPE_LABELS, CLUSTER_FEATURES, CV_FOLDS, DEFAULT_CONFIG, KMEANS_MAX_ITER, MAX_CLUSTERS,
    MIN_CLUSTERS, ROWS_PER_CLUSTER, ValuationConfig, regression_features,
)
from payscope.operators.boosting import BoostedTrees, Fit, fit_trees, scored
from payscope.operators.ranking import ranked
from payscope.session import cut_lineage

# --- feature layout -------------------------------------------------------------


def zero_filled(col: str) -> Column:
    """A feature value with null and NaN read as 0."""
    c = F.col(col).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def _long_layout(df: DataFrame, lists: Mapping[str, Sequence[str]], value: str) -> DataFrame:
    """One row per player and feature of its position's list."""
    per_pos = None
    for pos, feats in lists.items():
        arr = F.array(*[F.struct(F.lit(f).alias("feature"), zero_filled(f).alias(value)) for f in feats])
        cond = F.col("position") == pos
        per_pos = F.when(cond, arr) if per_pos is None else per_pos.when(cond, arr)
    return (df.select("player_id", "position", F.inline(per_pos)))


def feature_matrix(features: DataFrame, positions: Sequence[str] = tuple(ARCHETYPE_LABELS)) -> DataFrame:
    """The regression features of each player's position in long form."""
    lists = {p: regression_features(p) for p in positions}
    return _long_layout(features, lists, "value")


def standardize_cluster_features(features: DataFrame,
                                 lists: Mapping[str, Sequence[str]] = CLUSTER_FEATURES) -> DataFrame:
    """Z-scores of each position's clustering features within the position,
    with the population standard deviation; 0 where the deviation is 0."""
    long = _long_layout(features, lists, "x")
    stats = long.groupBy("position", "feature").agg(F.avg("x").alias("_mean"),
                                                     F.stddev_pop("x").alias("_sd"))
    # One row per (position, feature): a few dozen rows whatever the data size.
    j = long.join(F.broadcast(stats), ["position", "feature"])
    z = F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise((F.col("x") - F.col("_mean")) / F.col("_sd"))
    return j.select("player_id", "position", "feature", z.alias("z"))


def cluster_count(n: int) -> int:
    """k = min(4, max(2, n // 8))."""
    return min(MAX_CLUSTERS, max(MIN_CLUSTERS, n // ROWS_PER_CLUSTER))


def with_cluster_count(df: DataFrame) -> DataFrame:
    """Add ``k``, the cluster count of the row's position."""
    counts = df.groupBy("position").agg(F.count(F.lit(1)).alias("_n"))
    k = F.least(F.lit(MAX_CLUSTERS), F.greatest(F.lit(MIN_CLUSTERS),
                                                 F.floor(F.col("_n") / ROWS_PER_CLUSTER))).cast("int")
    counts = counts.select("position", k.alias("k"))
    return df.join(F.broadcast(counts), "position")


def label_archetypes(df: DataFrame, cluster_col: str = "cluster",
                     labels: Mapping[str, Sequence[str]] = ARCHETYPE_LABELS) -> DataFrame:
    """Rank each position's clusters by mean pay (best paid first, ties by the
    lower cluster) and name them by rank; ranks without a label are ``Cluster r``."""
    df = df.select("player_id", "position", cluster_col, "apy_m")
    means = df.groupBy("position", cluster_col).agg(F.avg("apy_m").alias("_pay"))
    ranks = means.select("position", cluster_col, (F.row_number().over(
        _ordered_window(["position"], [F.col("_pay").desc(), F.col(cluster_col).asc()])) - 1).cast("int").alias("rank"))
    label = None
    for pos, names in labels.items():
        arr = F.array(*[F.lit(x) for x in names])
        cond = (F.col("position") == pos) & (F.col("rank") < len(names))
        label = F.when(cond, arr[F.col("rank")]) if label is None else label.when(cond, arr[F.col("rank")])
    ranks = ranks.withColumn("archetype", F.coalesce(label, F.concat(F.lit("Cluster "), F.col("rank").cast("string"))))
    # One row per (position, cluster): at most positions x 4 rows.
    out = df.join(F.broadcast(ranks), ["position", cluster_col])
    return out.select("player_id", "position", F.col(cluster_col).alias("cluster"), "rank", "archetype")


def _ordered_window(part, order):
    return Window.partitionBy(*part).orderBy(*order)


# --- split and metrics ----------------------------------------------------------

def holdout_split(features: DataFrame, cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """About ``holdout_share`` of each position with at least
    ``min_rows_for_holdout`` rows is held out. A hash of the seed and the id
    alone puts each player in one of 65,536 buckets; the holdout is the first
    buckets that together reach the share. Bucket counts are exact at any size,
    so the split does not depend on row order or partitioning."""
    bucket = F.shiftrightunsigned(F.xxhash64(F.lit(cfg.seed), F.col("player_id")), 48)
    df = features.select("player_id", "position", bucket.alias("_bucket"))
    up_to = Window.partitionBy("position").orderBy("_bucket")
    reached = (df.groupBy("position", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumns({"_so_far": F.sum("_n").over(up_to), "_rows": F.sum("_n").over(Window.partitionBy("position"))}))
    cut = reached.filter(F.col("_so_far") >= cfg.holdout_share * F.col("_rows")).groupBy("position", "_rows").agg(
        F.min("_bucket").alias("_cut"))
    j = df.join(F.broadcast(cut), df.position.eqNullSafe(cut.position)).drop(cut.position)
    hold = (F.col("_rows") >= cfg.min_rows_for_holdout) & (F.col("_bucket") <= F.col("_cut"))
    return j.select("player_id", "position", hold.alias("is_holdout"))


def regression_metrics(df: DataFrame, label: str, prediction: str, holdout_col: str,
                       min_rows: int = 15) -> DataFrame:
    """Per position: holdout MAE and R² for positions of at least ``min_rows``
    rows, training MAE for smaller ones. R² is 1 - SSE / SST over the
    evaluated rows; null with fewer than 2 rows or a zero SST."""
    held = F.coalesce(F.col(holdout_col), F.lit(False))
    error = F.col(prediction) - F.col(label)
    paid = F.when(held, F.col(label))
    sums = df.groupBy("position").agg(
        F.count(F.lit(1)).alias("_rows"), F.avg(F.abs(error)).alias("_mae"),
        F.count_if(held).alias("_held"), F.avg(F.when(held, F.abs(error))).alias("_held_mae"),
        F.sum(F.when(held, error * error)).alias("_sse"), (F.var_pop(paid) * F.count(paid)).alias("_sst"))
    big = F.col("_rows") >= min_rows
    return sums.select(
        "position", F.when(big, "holdout").otherwise("training").alias("eval_set"),
        F.when(big, F.col("_held")).otherwise(F.col("_rows")).alias("n_eval"),
        F.when(big, F.col("_held_mae")).otherwise(F.col("_mae")).alias("mae"),
        F.when(big & (F.col("_held") >= 2) & (F.col("_sst") != 0), 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


# --- pay models -------------------------------------------------------------------

@dataclass
class PayModel:
    """A position's fitted pay model, on ``train_rows`` of its ``rows`` players."""

    position: str
    setting: str
    rows: int
    train_rows: int
    trees: BoostedTrees


def _feature_columns(positions: Sequence[str]) -> dict[str, Column]:
    return {f: zero_filled(f) for f in sorted({f for p in positions for f in regression_features(p)})}


def fit_pay_models(features: DataFrame, cfg: ValuationConfig = DEFAULT_CONFIG, drop_leaked: bool = False) -> dict[str, PayModel]:
    """Each position's pay model. Positions with at least ``min_rows_for_holdout``
    rows use the normal setting on their training players, smaller ones the small
    setting on all rows. ``features`` must carry ``is_holdout`` (see ``holdout_split``)."""
    return fit_pay_model_sets(features, cfg, [drop_leaked])[0]


def fit_pay_model_sets(features: DataFrame, cfg: ValuationConfig, drop_leaked: Sequence[bool]) -> list[dict[str, PayModel]]:
    """The models of ``fit_pay_models`` for each value of ``drop_leaked``, all fitted together."""
    sizes = {r["position"]: r for r in features.filter(F.col("position").isin(*cfg.positions)).groupBy("position").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("is_holdout")).alias("train")).collect()}
    big = {p: r["rows"] >= cfg.min_rows_for_holdout for p, r in sizes.items()}
    fits = [Fit(f"{p}/{i}", p, regression_features(p, drop), cfg.normal if big[p] else cfg.small,
                ~F.col("is_holdout") if big[p] else F.lit(True), draws=p)
            for i, drop in enumerate(drop_leaked) for p in cfg.positions if p in sizes]
    trees = fit_trees(features, fits, _feature_columns(cfg.positions), "position", "player_id", "apy_m", cfg.seed)
    return [{p: PayModel(p, (cfg.normal if big[p] else cfg.small).name, r["rows"], r["train" if big[p] else "rows"], trees[f"{p}/{i}"])
             for p in cfg.positions if (r := sizes.get(p)) and f"{p}/{i}" in trees} for i in range(len(drop_leaked))]


def predict_positions(models: Mapping[str, PayModel], features: DataFrame, floor: float = 1.1) -> DataFrame:
    """Add ``raw_score``, by the model of each row's position, and
    ``predicted_apy_m``, at least ``floor``; both null without a model."""
    trees = {p: m.trees for p, m in models.items()}
    out = scored(features, trees, F.col("position"), _feature_columns(list(models)))
    return out.withColumn("predicted_apy_m", F.when(F.col("raw_score").isNotNull(), F.greatest("raw_score", F.lit(floor))))


def contiguous_folds(features: DataFrame, folds: int = CV_FOLDS) -> DataFrame:
    """Each position's players in order of their id, cut into ``folds`` runs of
    equal length; the first runs take the players left over."""
    place = ranked(features.select("player_id", "position"), ["position"], [F.col("player_id")], "place")
    sizes = features.groupBy("position").agg(F.count(F.lit(1)).alias("n"))
    least, longer = F.expr(f"n div {folds}"), F.expr(f"n % {folds}")
    before = longer * (least + 1)
    at = F.col("place") - 1
    fold = F.when(at < before, F.floor(at / (least + 1))).otherwise(longer + F.floor((at - before) / F.greatest(least, F.lit(1))))
    return place.join(F.broadcast(sizes), "position").select("player_id", fold.cast("int").alias("fold"))


def cross_validate(features: DataFrame, cfg: ValuationConfig = DEFAULT_CONFIG, folds: int = CV_FOLDS) -> DataFrame:
    """R² over contiguous folds of each position's players, unfloored, with the
    normal setting. All folds of all positions are fitted together. A fold that
    can't be fitted or scored has no R²; mean and population deviation are over
    the others."""
    rows = cut_lineage(features.filter(F.col("position").isin(*cfg.positions)).join(contiguous_folds(features, folds), "player_id"))
    present = [r["position"] for r in rows.select("position").distinct().collect()]
    fits = [Fit(f"{p}/{i}", p, regression_features(p), cfg.normal, F.col("fold") != i) for p in present for i in range(folds)]
    columns = _feature_columns(cfg.positions)
    trees = fit_trees(rows, fits, columns, "position", "player_id", "apy_m", cfg.seed)
    out = scored(rows, trees, F.concat_ws("/", "position", "fold"), columns)
    error = F.col("raw_score") - F.col("apy_m")
    of_fold = out.groupBy("position", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("sse"), (F.var_pop("apy_m") * F.count("apy_m")).alias("sst"))
    r2 = F.when((F.col("n") >= 2) & (F.col("sst") > 0), 1 - F.col("sse") / F.col("sst"))
    return of_fold.withColumn("r2", r2).groupBy("position").agg(
        F.sum("n").alias("rows"), F.lit(folds).alias("folds"), F.count("r2").cast("int").alias("folds_scored"),
        F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"))


def top_features(models: Mapping[str, PayModel], k: int = 5, spark: SparkSession | None = None) -> DataFrame:
    """The k features that brought the most gain to each normal-setting model."""
    rows = []
    for p, m in models.items():
        if m.setting == "normal":
            best = sorted(zip(m.trees.importance.tolist(), m.trees.features), key=lambda t: -t[0])[:k]
            rows += [(p, i, f, v) for i, (v, f) in enumerate(best, 1)]
    spark = spark or SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "position string, rank int, feature string, importance double")


_STORED_MODEL = ("position string, setting string, rows long, train_rows long, fitted_on string, features array<string>, base double, "
                 "trees int, split array<int>, threshold array<double>, value array<double>, importance array<double>")


def save_pay_models(spark: SparkSession, models: Mapping[str, PayModel], path: str, fitted_on: str = "") -> None:
    """Store all pay models with their feature lists as one table."""
    rows = [(m.position, m.setting, m.rows, m.train_rows, fitted_on, t.features, t.base, len(t.split), t.split.ravel().tolist(),
             t.threshold.ravel().tolist(), t.value.ravel().tolist(), t.importance.tolist()) for m in models.values() for t in (m.trees,)]
    spark.createDataFrame(rows, _STORED_MODEL).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "pay_models"))


def load_pay_models(spark: SparkSession, path: str, fitted_on: str | None = None) -> dict[str, PayModel]:
    """The stored models, or only those fitted on ``fitted_on``."""
    stored = spark.read.schema(_STORED_MODEL).parquet(os.path.join(path, "pay_models"))
    rows = (stored if fitted_on is None else stored.filter(F.col("fitted_on") == fitted_on)).collect()
    return {r["position"]: PayModel(r["position"], r["setting"], r["rows"], r["train_rows"], BoostedTrees(
        list(r["features"]), r["base"], *[np.array(r[c]).reshape(r["trees"], -1) for c in ("split", "threshold", "value")],
        np.array(r["importance"]))) for r in rows}


# --- archetypes -------------------------------------------------------------------

@dataclass
class Clusterer:
    """A position's k-means model with its scaler; None for a single player."""

    position: str
    k: int
    features: list[str]
    model: PipelineModel | None = None


def _inputs(df: DataFrame, feats: Sequence[str]) -> DataFrame:
    """Zero-filled copies of the features under reserved names, so a stored
    model can score any frame that has the raw feature columns."""
    return df.withColumns({f"__f_{f}": zero_filled(f) for f in feats})


ROWS_PER_FIT_PARTITION = 200_000


def fit_clusterers(features: DataFrame, cfg: ValuationConfig = DEFAULT_CONFIG, workers: int = 8) -> dict[str, Clusterer]:
    """Each position's clusterer: the best of several k-means starts. All starts
    run side by side, as each is a series of small Spark jobs."""
    sizes = {r["position"]: r["count"] for r in features.groupBy("position").count().collect()}
    out = {p: Clusterer(p, cluster_count(sizes[p]), list(CLUSTER_FEATURES[p])) for p in cfg.positions if p in sizes}
    # Every start reads these rows again and again, so they have nothing but the inputs.
    rows = {p: cut_lineage(_inputs(features.filter(F.col("position") == p), c.features).select(*[f"__f_{f}" for f in c.features])
                           .coalesce(-(-sizes[p] // ROWS_PER_FIT_PARTITION))).persist()
            for p, c in out.items() if sizes[p] > 1}

    def start(task: tuple[str, int]) -> PipelineModel:
        p, i = task
        assembler = VectorAssembler(inputCols=[f"__f_{f}" for f in out[p].features], outputCol="features", handleInvalid="keep")
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
        km = KMeans(featuresCol="scaled", predictionCol="cluster", k=out[p].k, seed=cfg.seed + i, maxIter=KMEANS_MAX_ITER, tol=1e-9)
        return Pipeline(stages=[assembler, scaler, km]).fit(rows[p])

    tasks = [(p, i) for p in rows for i in range(cfg.kmeans_starts)]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        fitted = list(pool.map(start, tasks))
    for p, df in rows.items():
        out[p].model = min((m for (q, _), m in zip(tasks, fitted) if q == p), key=lambda m: m.stages[-1].summary.trainingCost)
        df.unpersist()
    return out


def cluster_positions(clusterers: Mapping[str, Clusterer], features: DataFrame) -> DataFrame:
    """Each player's cluster within the position."""
    out = features.sparkSession.createDataFrame([], "player_id string, position string, k int, cluster int")
    for p, c in clusterers.items():
        rows = features.filter(F.col("position") == p)
        found = c.model.transform(_inputs(rows, c.features)) if c.model else rows.withColumn("cluster", F.lit(0))
        out = out.unionByName(found.select("player_id", "position", F.lit(c.k).alias("k"), F.col("cluster").cast("int").alias("cluster")))
    return out


_STORED_CLUSTERER = "position string, k int, features array<string>, has_model boolean, fitted_on string"


def save_clusterers(spark: SparkSession, clusterers: Mapping[str, Clusterer], path: str, fitted_on: str = "") -> None:
    """Store each position's clusterer with its scaler, then the table that lists them."""
    for p, c in clusterers.items():
        if c.model:
            c.model.write().overwrite().save(os.path.join(path, "clusterers", p))
    rows = [(p, c.k, c.features, c.model is not None, fitted_on) for p, c in clusterers.items()]
    spark.createDataFrame(rows, _STORED_CLUSTERER).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "cluster_lists"))


def load_clusterers(spark: SparkSession, path: str, fitted_on: str | None = None) -> dict[str, Clusterer]:
    """The stored clusterers, or only those fitted on ``fitted_on``."""
    stored = spark.read.schema(_STORED_CLUSTERER).parquet(os.path.join(path, "cluster_lists"))
    rows = (stored if fitted_on is None else stored.filter(F.col("fitted_on") == fitted_on)).collect()
    return {r["position"]: Clusterer(r["position"], r["k"], list(r["features"]), PipelineModel.load(
        os.path.join(path, "clusterers", r["position"])) if r["has_model"] else None) for r in rows}
