"""The valuation job, its cross-validation and the update after a delivery, with few boosting rounds."""

import os
import threading
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sample_tables import data_root
from payscope.config import DEFAULT_CONFIG
from payscope.operators import models as M
from payscope.plans import refresh, stages
from payscope.plans.rescore import rescore_after_delivery, update_features
from payscope.plans.valuation import PREDICTION_COLUMNS, ValuationRun, run_valuation
from payscope.sources import read_table

CFG = replace(DEFAULT_CONFIG, normal=replace(DEFAULT_CONFIG.normal, rounds=15), small=replace(DEFAULT_CONFIG.small, rounds=5), kmeans_starts=1)


@pytest.fixture(scope="module")
def feeds(spark):
    sf = os.path.join(data_root(), "sf0.01")
    return [read_table(spark, sf, t) for t in ("seasonal_stats", "rosters", "contracts_raw")]


@pytest.fixture(scope="module")
def features(feeds):
    return stages.features_from_feeds(*feeds, CFG).cache()


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_folds_are_contiguous_and_equal(features):
    rows = M.contiguous_folds(features).join(features.select("player_id", "position"), "player_id").collect()
    for position in {r.position for r in rows}:
        folds = [r.fold for r in sorted(rows, key=lambda r: r.player_id) if r.position == position]
        assert folds == sorted(folds) and set(folds) == set(range(4))
        sizes = [n for _, n in sorted(Counter(folds).items())]
        assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1


def test_small_groups_are_cross_validated_as_far_as_possible(spark, features):
    few = features.filter("position = 'QB'").limit(3).union(features.filter("position = 'TE'").limit(30))
    rows = {r.position: r for r in M.cross_validate(few, CFG).collect()}
    assert rows["QB"].rows == 3 and rows["QB"].folds_scored == 0 and rows["QB"].r2_mean is None
    assert rows["TE"].folds_scored == 4 and rows["TE"].r2_std >= 0


def test_clustering_reads_nothing_but_its_inputs(features, monkeypatch):
    kept = {}
    monkeypatch.setattr(M, "cut_lineage", lambda df: kept.setdefault(len(kept), df))
    clusterers = M.fit_clusterers(features, CFG)
    assert [len(df.columns) for df in kept.values()] == [len(c.features) for c in clusterers.values()]


def test_models_with_and_without_leaked_features_are_fitted_together(features, monkeypatch):
    calls, fit = [], M.fit_trees
    monkeypatch.setattr(M, "fit_trees", lambda *a, **k: calls.append(a) or fit(*a, **k))
    run = ValuationRun(features, CFG)
    without, with_all = run.pay_models_without_leaks(), run.pay_models()
    assert len(calls) == 1 and without.keys() == with_all.keys()
    alone = M.fit_pay_models(run.features, CFG)
    for p, m in with_all.items():
        assert len(m.trees.features) == len(without[p].trees.features) + 2
        assert (m.trees.value == alone[p].trees.value).all()


def test_cross_validation_runs_beside_the_clustering(features, scratch, monkeypatch):
    begun, validate, cluster = threading.Event(), M.cross_validate, M.fit_clusterers
    monkeypatch.setattr(M, "cross_validate", lambda *a: begun.set() or validate(*a))
    seen = []
    monkeypatch.setattr(M, "fit_clusterers", lambda *a: seen.append(begun.wait(60)) or cluster(*a))
    run_valuation(features, scratch, CFG)
    assert seen == [True]


def test_run_writes_all_outputs_and_goes_on_from_stored_models(spark, features, scratch, monkeypatch):
    stored = run_valuation(features, scratch, CFG)
    assert stored.columns == list(PREDICTION_COLUMNS) and stored.count() == features.count()
    assert stored.filter("predicted_apy_m < 1.1 or archetype is null").isEmpty()
    for report in ("holdout_metrics", "cross_validation", "top_features", "leaderboards"):
        assert not spark.read.parquet(os.path.join(scratch, "reports", report)).isEmpty()
    first = {tuple(r) for r in stored.collect()}

    def refuse(*args, **kwargs):
        raise AssertionError("fitted again")

    monkeypatch.setattr(M, "fit_pay_models", refuse)
    monkeypatch.setattr(M, "fit_clusterers", refuse)
    again = ValuationRun(features, CFG, os.path.join(scratch, "models"))
    assert {tuple(r) for r in again.predictions().collect()} == first
    with pytest.raises(AssertionError, match="fitted again"):
        ValuationRun(features.limit(20), CFG, os.path.join(scratch, "models")).pay_models()


def test_refresh_resumes_in_the_last_stage(spark, scratch):
    sf = os.path.join(data_root(), "sf0.001")
    assert refresh.run_refresh(spark, sf, scratch, CFG, stop_after=3) == list(refresh.STAGES[:3])
    assert refresh.run_refresh(spark, sf, scratch, CFG) == ["value_players"]
    assert refresh.run_refresh(spark, sf, scratch, CFG) == []
    assert all(r["rows"] > 0 for r in refresh.stage_report(spark, scratch).collect())


def test_update_equals_a_rebuild(spark, feeds, features, scratch):
    report = rescore_after_delivery(spark, os.path.join(data_root(), "sf0.01"), scratch, cfg=CFG).cache()
    updated = spark.read.parquet(os.path.join(scratch, "features", "version=1"))
    assert same(updated, features.select(updated.columns))
    assert same(update_features(scratch, 2, *feeds, "2024-07-01 00:00:00", CFG), features.select(updated.columns))
    counts = {r["status"]: r["count"] for r in report.groupBy("status").count().collect()}
    assert counts["changed"] > 0 and counts["unchanged"] > 0
    assert report.filter("status != 'removed'").count() == features.count()
    assert report.filter(F.col("apy_m_after").isNull() != F.col("predicted_apy_m_after").isNull()).isEmpty()
