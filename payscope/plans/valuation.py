"""The valuation job: archetypes, pay models, predictions and reports.

``ValuationRun`` holds one run over a features table: the holdout split, the
fitted models (fitted once, on first use) and the prediction table built from
them. ``run_valuation`` is the batch entry point that writes every output;
``refresh_valuation_run`` chains all stages with resumable stage tables.
"""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.config import DEFAULT_CONFIG, ValuationConfig
from payscope.operators import analytics as A
from payscope.operators import models as M
from payscope.plans import stages
from payscope.plans.queries import features_table
from payscope.sources import feeds_version, read_table, write_csv, write_parquet
from payscope.session import checkpoint_dir, cut_lineage, folder_key as _folder_key, new_output_dir

PREDICTION_COLUMNS = (
    "player_id", "player_name", "position", "archetype", "team", "age", "games", "seasons",
    "attempts", "carries", "targets", "passing_yards_adj", "rushing_yards_adj",
    "receiving_yards_adj", "peak_passing_tds_adj", "peak_rushing_tds_adj",
    "peak_receiving_tds_adj", "playoff_games", "guarantee_pct", "fa_year", "draft_round",
    "age_bucket", "is_rookie_deal", "is_legit_market", "apy_m", "predicted_apy_m", "delta_m",
    "delta_pct", "is_holdout",
)


class ValuationRun:
    """One valuation over a features table (one row per valued player). Models
    are fitted on first use. With a ``store``, each kind is written there as soon
    as it is fitted, and a later run over the same rows takes it from there."""

    def __init__(self, features: DataFrame, cfg: ValuationConfig = DEFAULT_CONFIG, store: str | None = None):
        self.cfg, self.store = cfg, store
        split = M.holdout_split(features, cfg).select("player_id", "is_holdout")
        self.features = cut_lineage(features.join(split, "player_id"))
        self._models: dict = {}
        self._lock = threading.RLock()

    def fitted_on(self) -> str:
        """Tells the training rows and settings of this run from those of others."""
        row = F.xxhash64(*[F.col(c) for c in sorted(self.features.columns)]).cast("decimal(38,0)")
        n, total = self.features.agg(F.count(F.lit(1)), F.sum(row)).first()
        return f"{n}-{total}-{self.cfg!r}"

    def _kept(self, kind: str, fit, save, load) -> dict:
        with self._lock:
            if kind not in self._models:
                if self.store is None:
                    self._models[kind] = fit()
                    return self._models[kind]
                spark, key = self.features.sparkSession, self.fitted_on()
                try:
                    self._models[kind] = load(spark, self.store, key)
                except AnalysisException:  # nothing stored yet
                    self._models[kind] = {}
                if not self._models[kind]:
                    self._models[kind] = fit()
                    save(spark, self._models[kind], self.store, key)
            return self._models[kind]

    def pay_models(self) -> dict[str, M.PayModel]:
        return self._kept("pay", lambda: M.fit_pay_models(self.features, self.cfg), M.save_pay_models, M.load_pay_models)

    def pay_models_without_leaks(self) -> dict[str, M.PayModel]:
        """Pay models without the two features that are derived from pay; never
        stored. Without a store, missing models with all features are fitted along."""
        with self._lock:
            if "no_leak" not in self._models:
                kinds = {"no_leak": True} if self.store or "pay" in self._models else {"no_leak": True, "pay": False}
                self._models |= zip(kinds, M.fit_pay_model_sets(self.features, self.cfg, list(kinds.values())))
            return self._models["no_leak"]

    def clusterers(self) -> dict[str, M.Clusterer]:
        return self._kept("clusters", lambda: M.fit_clusterers(self.features, self.cfg), M.save_clusterers, M.load_clusterers)

    def clusters(self) -> DataFrame:
        return M.cluster_positions(self.clusterers(), self.features)

    def archetypes(self) -> DataFrame:
        assigned = self.clusters().join(self.features.select("player_id", "apy_m"), "player_id")
        return M.label_archetypes(assigned, "cluster")

    def scores(self) -> DataFrame:
        return M.predict_positions(self.pay_models(), self.features, self.cfg.prediction_floor_m)

    def predictions(self) -> DataFrame:
        arch = self.archetypes().select("player_id", "archetype")
        return A.add_value_gap(self.scores().join(arch, "player_id")).select(*PREDICTION_COLUMNS)


_RUNS: dict = {}
_RUNS_LOCK = threading.Lock()


def valuation_run(spark: SparkSession, sf_dir: str, cfg: ValuationConfig = DEFAULT_CONFIG) -> ValuationRun:
    """The run over the feeds in ``sf_dir``, shared by all callers in this session."""
    key = (spark.sparkContext.applicationId, os.path.abspath(sf_dir), feeds_version(spark, sf_dir), repr(cfg))
    with _RUNS_LOCK:
        if key not in _RUNS:
            if cfg == DEFAULT_CONFIG:
                features = features_table(spark, sf_dir)
            else:
                st, ro, cr = (read_table(spark, sf_dir, t) for t in ("seasonal_stats", "rosters", "contracts_raw"))
                features = stages.features_from_feeds(st, ro, cr, cfg)
            _RUNS[key] = ValuationRun(features, cfg)
        return _RUNS[key]


def store_valuation(run: ValuationRun, out_dir: str) -> DataFrame:
    """Write a run's models, holdout metrics, cross-validated R², top features
    and report boards, and last the predictions table (CSV, then Parquet), whose
    commit marks the run complete. Returns the stored predictions."""
    spark, models, reports = run.features.sparkSession, os.path.join(out_dir, "models"), os.path.join(out_dir, "reports")
    with ThreadPoolExecutor(max_workers=1) as pool:
        # Clustering is a long series of small jobs; cross-validation uses the cores that it leaves idle.
        validated = pool.submit(M.cross_validate, run.features, run.cfg)
        run.clusterers()
        run.pay_models()
    if run.store != models:
        M.save_pay_models(spark, run.pay_models(), models)
        M.save_clusterers(spark, run.clusterers(), models)
    preds = run.predictions().persist()
    write_parquet(M.regression_metrics(preds, "apy_m", "predicted_apy_m", "is_holdout",
                                       run.cfg.min_rows_for_holdout), os.path.join(reports, "holdout_metrics"))
    write_parquet(validated.result(), os.path.join(reports, "cross_validation"))
    write_parquet(M.top_features(run.pay_models(), 5, spark), os.path.join(reports, "top_features"))
    write_parquet(A.batch_report_leaderboards(A.market_scope(preds)), os.path.join(reports, "leaderboards"))
    write_csv(preds, os.path.join(out_dir, "predictions.csv"))
    write_parquet(preds, os.path.join(out_dir, "predictions.parquet"))
    preds.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "predictions.parquet"))


def run_valuation(features: DataFrame, out_dir: str, cfg: ValuationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fit, predict and write everything (see ``store_valuation``). Run again
    over the same rows after a stop, it goes on from the models already stored."""
    return store_valuation(ValuationRun(features, cfg, os.path.join(out_dir, "models")), out_dir)


# --- named queries ----------------------------------------------------------------

def feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.feature_matrix(features_table(spark, sf_dir))


def standardize_cluster_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.standardize_cluster_features(features_table(spark, sf_dir))


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return valuation_run(spark, sf_dir).features.select("player_id", "position", "is_holdout")


def cluster_players(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each position's clusterer with its scaler; return every player's cluster."""
    run = valuation_run(spark, sf_dir)
    M.save_clusterers(spark, run.clusterers(), out_dir or new_output_dir(spark, "clusterers"))
    return run.clusters()


def fit_value_models(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each position's pay model with its feature list; return one row per model."""
    models = valuation_run(spark, sf_dir).pay_models()
    M.save_pay_models(spark, models, out_dir or new_output_dir(spark, "value-models"))
    rows = [(p, m.setting, m.rows, m.train_rows, len(m.trees.features)) for p, m in models.items()]
    return spark.createDataFrame(rows, "position string, setting string, rows long, train_rows long, features int")


def predict_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    return valuation_run(spark, sf_dir).scores().select(
        "player_id", "position", "raw_score", "predicted_apy_m", "is_holdout")


def value_players(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a whole valuation: models, metrics, boards and predictions; return the predictions."""
    return store_valuation(valuation_run(spark, sf_dir), out_dir or new_output_dir(spark, "valuation"))


def top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.top_features(valuation_run(spark, sf_dir).pay_models(), 5, spark)


def cross_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.cross_validate(valuation_run(spark, sf_dir).features)


def save_and_reload_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store every position's models, load them back and compare their outputs."""
    run = valuation_run(spark, sf_dir)
    path = os.path.join(checkpoint_dir(spark), "model-store", _folder_key(sf_dir))
    M.save_pay_models(spark, run.pay_models(), path)
    M.save_clusterers(spark, run.clusterers(), path)
    again = M.predict_positions(M.load_pay_models(spark, path), run.features, run.cfg.prediction_floor_m)
    clusters = M.cluster_positions(M.load_clusterers(spark, path), run.features)
    both = (run.scores().select("player_id", "position", F.col("predicted_apy_m").alias("a"))
            .join(again.select("player_id", F.col("predicted_apy_m").alias("b")), "player_id")
            .join(run.clusters().select("player_id", F.col("cluster").alias("ca")), "player_id")
            .join(clusters.select("player_id", F.col("cluster").alias("cb")), "player_id"))
    return both.groupBy("position").agg(
        F.count(F.lit(1)).alias("rows_scored"), F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_diff"),
        F.count_if(F.col("ca") != F.col("cb")).alias("cluster_mismatches"))


def leakage_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Holdout accuracy with all features and without the two derived from pay."""
    run = valuation_run(spark, sf_dir)
    parts, without = [], run.pay_models_without_leaks()
    for name, fitted in (("all", run.pay_models()), ("no_leak", without)):
        models = {p: m for p, m in fitted.items() if m.setting == "normal"}
        if not models:
            continue
        scored = M.predict_positions(models, run.features.filter(F.col("position").isin(*models)), run.cfg.prediction_floor_m)
        met = M.regression_metrics(scored, "apy_m", "predicted_apy_m", "is_holdout",
                                   run.cfg.min_rows_for_holdout)
        nfeat = spark.createDataFrame([(p, len(m.trees.features)) for p, m in models.items()],
                                      "position string, features int")
        parts.append(met.join(F.broadcast(nfeat), "position").select(
            "position", F.lit(name).alias("feature_set"), "features",
            F.col("n_eval").alias("holdout_rows"), F.col("mae").alias("holdout_mae"),
            F.col("r2").alias("holdout_r2")))
    schema = ("position string, feature_set string, features int, holdout_rows long, "
              "holdout_mae double, holdout_r2 double")
    out = spark.createDataFrame([], schema)
    for p in parts:
        out = out.unionByName(p)
    return out
