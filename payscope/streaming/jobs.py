"""Incremental maintenance of the current-contract and stat-line tables.

Streams read the feeds as Parquet file sources, keep per-key state in the
state store (checkpointed, so a restart neither loses nor double counts a
record) and emit the keys a micro-batch changed. Each micro-batch writes its
changed rows to ``<out>/changes/batch_id=<n>``, overwriting that folder, so a
replayed batch rewrites the same files; the current table is the last row
written for each key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.config import DEFAULT_CONFIG, SKILL_POSITIONS, ValuationConfig
from payscope.operators import contracts as C
from payscope.operators.stats import STAT_KEYS
from payscope.session import checkpoint_dir, folder_key
from payscope.sources.schemas import CONTRACTS_RAW, SEASONAL_STATS

CONTRACT_VALUES = [c for c in C.CLEAN_CONTRACT_COLUMNS if c != "gsis_id"]


# --- sources and sinks ------------------------------------------------------------

def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file source over ``path``: a folder of files, or a single
    file (read through its parent folder with a file-name filter)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


COMPACT_EVERY = 20


def _write_changes(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows; a replayed batch overwrites its
    own folder with the same rows. ``batch_id`` comes from the folder name."""
    batch.write.mode("overwrite").parquet(os.path.join(out_dir, "changes", f"batch_id={batch_id}"))


def _change_writer(out_dir: str, keys: Sequence[str], schema: T.StructType):
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_changes(batch, out_dir, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            compact(batch.sparkSession, out_dir, keys, schema, batch_id)
    return write


def run_stream(stream: DataFrame, out_dir: str, checkpoint: str, keys: Sequence[str],
               schema: T.StructType, once: bool = True):
    """Start the stream (update mode) with its checkpoint; with ``once``
    process everything available now and stop."""
    w = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_change_writer(out_dir, keys, schema)))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """The highest batch id with a completely written snapshot."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(os.path.join(out_dir, "snapshots"))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    done = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def current_rows(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: T.StructType,
                 upto: int | None = None) -> DataFrame:
    """The last written row of every key: the newest snapshot plus the change
    batches after it (the batch filter prunes whole folders)."""
    cols = [f.name for f in schema.fields]
    parts = []
    snap = _latest_snapshot(spark, out_dir)
    if snap is not None and (upto is None or snap <= upto):
        parts.append(spark.read.parquet(os.path.join(out_dir, "snapshots", f"upto={snap}"))
                     .select(*cols).withColumn("batch_id", F.lit(snap).cast("long")))
    else:
        snap = None
    changes_path = os.path.join(out_dir, "changes")
    if _exists(spark, changes_path):
        ch = spark.read.parquet(changes_path)
        if snap is not None:
            ch = ch.filter(F.col("batch_id") > snap)
        if upto is not None:
            ch = ch.filter(F.col("batch_id") <= upto)
        parts.append(ch.select(*cols, F.col("batch_id").cast("long")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    others = [c for c in cols if c not in keys]
    latest = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*others), "batch_id").alias("_r"))
              .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def compact(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: T.StructType,
            upto: int) -> None:
    """Write the current rows as of batch ``upto`` as a snapshot, so readers
    resolve only the batches after it. Older batches are left in place."""
    current_rows(spark, out_dir, keys, schema, upto).write.mode("overwrite").parquet(
        os.path.join(out_dir, "snapshots", f"upto={upto}"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


# Version of each job's state layout; a change of layout starts from a new
# checkpoint instead of failing to restore an incompatible one.
STATE_LAYOUT = {"contracts_current": 2, "latest_lines": 2, "career_totals": 3, "contract_upsert": 1}


def _work_dir(spark: SparkSession, name: str, source: str) -> str:
    return os.path.join(checkpoint_dir(spark), "streams", f"{name}-v{STATE_LAYOUT[name]}",
                        folder_key(source))


# --- current contracts ---------------------------------------------------------------

def contract_order_key() -> Column:
    return F.struct(F.col("year_signed").isNotNull(), F.col("year_signed"), F.col("apy"), -F.col("row_no"))


def cleaned_contract_rows(raw: DataFrame, positions: Sequence[str] = SKILL_POSITIONS) -> DataFrame:
    """Row-wise cleaning (filters, amounts, id) before the per-player aggregation."""
    df = raw.select("row_no", "gsis_id", "player", "position", "team", "is_active", "year_signed",
                    "years", "value", "apy", "guaranteed", "draft_round", "draft_overall",
                    "draft_year", "inflated_apy")
    df = C.filter_positions(df, positions)
    df = C.contract_terms(C.active_paid_contracts(C.parse_amounts(df)))
    return C.clean_ids(df).withColumn("_key", contract_order_key())


def contract_state(rows: DataFrame) -> DataFrame:
    """Mergeable per-player state: for every column, the winning value and
    the order key it won with. Merging two states is the same aggregation
    over their union, so it is associative and idempotent."""
    aggs = []
    for c in CONTRACT_VALUES:
        k = F.when(F.col(c).isNotNull(), F.col("_key"))
        aggs += [F.max_by(F.col(c), k).alias(c), F.max(k).alias(f"_k_{c}")]
    return rows.groupBy("gsis_id").agg(*aggs)


def merge_contract_state(state: DataFrame, rows_or_state: DataFrame) -> DataFrame:
    """Merge more state (or more cleaned rows) into a stored state."""
    if "_key" in rows_or_state.columns:
        rows_or_state = contract_state(rows_or_state)
    both = state.unionByName(rows_or_state)
    aggs = []
    for c in CONTRACT_VALUES:
        aggs += [F.max_by(F.col(c), F.col(f"_k_{c}")).alias(c), F.max(f"_k_{c}").alias(f"_k_{c}")]
    return both.groupBy("gsis_id").agg(*aggs)


def state_table(state: DataFrame) -> DataFrame:
    return state.select(*C.CLEAN_CONTRACT_COLUMNS)


def upsert_contracts(spark: SparkSession, raw: DataFrame, cutoff: str, table_dir: str) -> DataFrame:
    """Write the current-contract state from records loaded before ``cutoff``
    (a UTC wall-clock time, ``YYYY-MM-DD HH:MM:SS``; version 0), then merge the records loaded at or after it (version 1).
    Only players touched by the later records are re-aggregated; the others
    are carried over. Returns the final table."""
    ts = F.lit(f"{cutoff}+00:00").cast("timestamp")
    early = cleaned_contract_rows(raw.filter(F.col("loaded_at") < ts))
    late = cleaned_contract_rows(raw.filter(F.col("loaded_at") >= ts))
    v0 = os.path.join(table_dir, "version=0")
    contract_state(early).write.mode("overwrite").parquet(v0)
    stored = spark.read.parquet(v0)
    merged = apply_contract_records(stored, late)
    v1 = os.path.join(table_dir, "version=1")
    merged.write.mode("overwrite").parquet(v1)
    return state_table(spark.read.parquet(v1))


def apply_contract_records(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert cleaned rows into a stored state by player id."""
    incoming = contract_state(rows)
    touched = incoming.select("gsis_id")
    untouched = stored.join(touched, "gsis_id", "left_anti")
    affected = stored.join(touched, "gsis_id", "left_semi")
    return untouched.unionByName(merge_contract_state(affected, incoming))


def contract_feed_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    from payscope.sources import read_table
    raw = read_table(spark, sf_dir, "contracts_raw")
    return upsert_contracts(spark, raw, "2023-01-01 00:00:00",
                            _work_dir(spark, "contract_upsert", sf_dir))


def contracts_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, once: bool = True):
    """Maintain the current contract per player while records arrive."""
    raw = file_stream(spark, source, CONTRACTS_RAW, max_files_per_trigger)
    state = contract_state(cleaned_contract_rows(raw))
    return run_stream(state.select(*C.CLEAN_CONTRACT_COLUMNS), out_dir, checkpoint, ["gsis_id"],
                      CLEAN_CONTRACT_SCHEMA, once)


CLEAN_CONTRACT_SCHEMA = T.StructType([
    T.StructField("gsis_id", T.StringType()), T.StructField("player", T.StringType()),
    T.StructField("position", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("year_signed", T.IntegerType()), T.StructField("years", T.IntegerType()),
    T.StructField("fa_year", T.IntegerType()), T.StructField("apy", T.DoubleType()),
    T.StructField("total_value", T.DoubleType()), T.StructField("total_guaranteed", T.DoubleType()),
    T.StructField("guarantee_pct", T.DoubleType()), T.StructField("draft_round", T.IntegerType()),
    T.StructField("draft_overall", T.IntegerType()), T.StructField("draft_year", T.IntegerType()),
    T.StructField("inflated_apy", T.DoubleType()),
])


def contracts_stream_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    source = os.path.join(sf_dir, "contracts_raw.parquet")
    work = _work_dir(spark, "contracts_current", sf_dir)
    contracts_stream(spark, source, os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    return current_rows(spark, os.path.join(work, "table"), ["gsis_id"], CLEAN_CONTRACT_SCHEMA)


# --- stat lines ---------------------------------------------------------------------

def latest_lines_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, once: bool = True):
    """Keep the latest-loaded line per (player, season, season type)."""
    lines = file_stream(spark, source, SEASONAL_STATS, max_files_per_trigger)
    others = [c for c in lines.columns if c not in STAT_KEYS]
    latest = (lines.groupBy(*STAT_KEYS)
              .agg(F.max_by(F.struct(*others), "loaded_at").alias("_r"))
              .select(*STAT_KEYS, *[F.col(f"_r.{c}").alias(c) for c in others]))
    return run_stream(latest, out_dir, checkpoint, list(STAT_KEYS), SEASONAL_STATS, once)


def stats_stream_latest_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    source = os.path.join(sf_dir, "seasonal_stats.parquet")
    work = _work_dir(spark, "latest_lines", sf_dir)
    latest_lines_stream(spark, source, os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    return current_rows(spark, os.path.join(work, "table"), list(STAT_KEYS), SEASONAL_STATS)


CAREER_TOTALS_SCHEMA = T.StructType([
    T.StructField("player_id", T.StringType()), T.StructField("seasons", T.LongType()),
    T.StructField("career_games", T.LongType()), T.StructField("career_fantasy_points", T.DoubleType()),
])


SEASON_LINE_SCHEMA = T.StructType([
    T.StructField("player_id", T.StringType()), T.StructField("season", T.IntegerType()),
    T.StructField("games", T.IntegerType()), T.StructField("fp", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def _career_totals_writer(out_dir: str):
    """Per micro-batch: store the changed season lines, then recompute the
    totals of the players they belong to from the stored lines."""
    lines_dir = os.path.join(out_dir, "season_lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_changes(batch, lines_dir, batch_id)
        touched = batch.select("player_id").distinct()
        lines = current_rows(spark, lines_dir, ["player_id", "season"], SEASON_LINE_SCHEMA)
        totals = (lines.join(touched, "player_id", "left_semi").groupBy("player_id")
                  .agg(F.count(F.lit(1)).alias("seasons"),
                       F.coalesce(F.sum("games"), F.lit(0)).cast("long").alias("career_games"),
                       F.coalesce(F.sum("fp"), F.lit(0.0)).alias("career_fantasy_points")))
        _write_changes(totals, out_dir, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            compact(spark, lines_dir, ["player_id", "season"], SEASON_LINE_SCHEMA, batch_id)
            compact(spark, out_dir, ["player_id"], CAREER_TOTALS_SCHEMA, batch_id)
    return write


def career_totals_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         cfg: ValuationConfig = DEFAULT_CONFIG,
                         max_files_per_trigger: int | None = None, once: bool = True):
    """Regular-season career games and fantasy points per player, where only
    the latest-loaded line of each season counts. The stream keeps the latest
    line per (player, season) in the state store (a built-in aggregation,
    combined map-side, so a player id with a large share of lines is not sent
    whole to one task); each micro-batch then recomputes the totals of the
    players it touched. A restated line replaces its season's contribution and
    a stale one changes nothing."""
    lines = (file_stream(spark, source, SEASONAL_STATS, max_files_per_trigger)
             .filter((F.col("season_type") == "REG")
                     & F.col("season").between(cfg.first_season, cfg.last_season)))
    latest = (lines.groupBy("player_id", "season")
              .agg(F.max_by(F.struct(
                  F.col("games"),
                  F.when(~F.isnan("fantasy_points_ppr"), F.col("fantasy_points_ppr")).alias("fp"),
                  F.col("loaded_at")), F.col("loaded_at")).alias("_r"))
              .select("player_id", "season", "_r.games", "_r.fp", "_r.loaded_at"))
    w = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_career_totals_writer(out_dir)))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def stats_stream_career_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    source = os.path.join(sf_dir, "seasonal_stats.parquet")
    work = _work_dir(spark, "career_totals", sf_dir)
    career_totals_stream(spark, source, os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    return current_rows(spark, os.path.join(work, "table"), ["player_id"], CAREER_TOTALS_SCHEMA)
