"""Incremental jobs: streams survive a restart, the upsert equals a rebuild, the refresh resumes."""

import os

import pyarrow.parquet as pq

from compare import assert_same
from sample_tables import data_root
from payscope.operators import contracts as C
from payscope.plans import refresh as RF
from payscope.sources import read_table
from payscope.streaming import jobs as J


def _split_feed(src: str, out_dir: str, parts: int) -> list:
    """Cut a feed into files ordered by load time, as if delivered over time."""
    table = pq.read_table(src).sort_by("loaded_at")
    n = table.num_rows
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        part = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_contract_stream_restart_equals_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(J, "COMPACT_EVERY", 2)
    sf = os.path.join(data_root(), "sf0.001")
    staging = os.path.join(scratch, "staging")
    paths = _split_feed(os.path.join(sf, "contracts_raw.parquet"), staging, 4)
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for p in paths[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    J.contracts_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    # The later half arrives after a stop; the restart resumes from the checkpoint.
    for p in paths[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    J.contracts_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    J.contracts_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    assert os.listdir(os.path.join(out, "snapshots"))
    got = J.current_rows(spark, out, ["gsis_id"], J.CLEAN_CONTRACT_SCHEMA)
    expected = C.clean_contracts(read_table(spark, sf, "contracts_raw")).toPandas()
    assert_same(got, expected, ["gsis_id"])


def test_latest_lines_stream_ignores_stale_lines(spark, scratch):
    sf = os.path.join(data_root(), "sf0.001")
    src = os.path.join(sf, "seasonal_stats.parquet")
    table = pq.read_table(src).sort_by([("loaded_at", "descending")])
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(source, "a.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    J.latest_lines_stream(spark, source, out, ckpt)
    # Older lines arrive last and must not replace newer ones.
    pq.write_table(table.slice(half), os.path.join(source, "b.parquet"))
    J.latest_lines_stream(spark, source, out, ckpt)
    got = J.current_rows(spark, out, ["player_id", "season", "season_type"], J.SEASONAL_STATS)
    from payscope.operators.stats import latest_stat_lines
    expected = latest_stat_lines(read_table(spark, sf, "seasonal_stats")).toPandas()
    assert_same(got, expected, ["player_id", "season", "season_type"])


def test_upsert_equals_rebuild_and_is_idempotent(spark, scratch):
    sf = os.path.join(data_root(), "odd")
    raw = read_table(spark, sf, "contracts_raw")
    final = J.upsert_contracts(spark, raw, "2023-01-01 00:00:00", os.path.join(scratch, "t"))
    expected = C.clean_contracts(raw).toPandas()
    assert_same(final, expected, ["gsis_id"])
    stored = spark.read.parquet(os.path.join(scratch, "t", "version=1"))
    late = J.cleaned_contract_rows(raw.filter("loaded_at >= timestamp'2023-01-01 00:00:00'"))
    again = J.state_table(J.apply_contract_records(stored, late))
    assert_same(again, expected, ["gsis_id"])


def test_refresh_resumes_at_first_incomplete_stage(spark, scratch, monkeypatch):
    sf = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "refresh")
    assert RF.run_refresh(spark, sf, out, stop_after=2) == ["build_player_stats", "clean_contracts"]
    marker = os.path.join(out, "player_stats.parquet", "_SUCCESS")
    before = os.stat(marker).st_mtime_ns
    # Only the remaining stages run; the model stage is replaced by a light stand-in here.
    monkeypatch.setattr(RF, "run_valuation", lambda features, out_dir, cfg: features.write.mode(
        "overwrite").parquet(os.path.join(out_dir, "predictions.parquet")))
    assert RF.run_refresh(spark, sf, out) == ["build_player_table", "value_players"]
    assert os.stat(marker).st_mtime_ns == before
    report = {r.stage: r.rows for r in RF.stage_report(spark, out).collect()}
    assert report["value_players"] == report["build_player_table"] > 0


def test_career_totals_stream_restart_equals_batch(spark, scratch):
    from compare import duck
    from payscope.plans.reference_sql import STATS_CAREER_TOTALS_SQL

    sf = os.path.join(data_root(), "odd")
    staging = os.path.join(scratch, "staging")
    paths = _split_feed(os.path.join(sf, "seasonal_stats.parquet"), staging, 3)
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    os.link(paths[0], os.path.join(source, "part-000.parquet"))
    J.career_totals_stream(spark, source, out, ckpt)
    for p in paths[1:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    J.career_totals_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    got = J.current_rows(spark, out, ["player_id"], J.CAREER_TOTALS_SCHEMA)
    assert_same(got, duck(sf, STATS_CAREER_TOTALS_SQL), ["player_id"])
