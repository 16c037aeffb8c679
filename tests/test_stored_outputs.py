"""Tables that jobs store, and how they follow changed or incomplete feeds."""

import os

import pytest
from pyspark.sql import functions as F

from sample_tables import data_root
from payscope.plans import queries as Q
from payscope.plans.stages import PLAYER_STATS_COLUMNS
from payscope.sources import feeds_version, read_table, scan_csv, write_csv
from payscope.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS


@pytest.fixture
def odd():
    return os.path.join(data_root(), "odd")


def stored(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_clean_contracts_are_stored_as_parquet_and_csv(spark, odd, scratch):
    rows = Q.clean_contracts(spark, odd, scratch)
    expected = Q.contracts_table(spark, odd)
    assert rows.exceptAll(expected).count() == expected.exceptAll(rows).count() == 0
    assert stored(spark, scratch, "contracts_clean").count() == expected.count()
    csv = scan_csv(spark, os.path.join(scratch, "contracts_clean.csv"))
    assert csv.columns == expected.columns and csv.count() == expected.count()


def test_landed_feed_has_a_csv_copy_with_json_schedules(spark, odd, scratch):
    landed = Q.land_contract_feed(spark, odd, scratch)
    csv = scan_csv(spark, os.path.join(scratch, "contracts_raw.csv"))
    assert csv.count() == landed.count() == read_table(spark, odd, "contracts_raw").count()
    assert csv.filter("cols not like '[%'").count() == 0


def test_csv_keeps_texts_types_and_times(spark, scratch):
    # Made-up texts that CSV readers tend to change.
    texts = [' a ', '"quoted", twice', 'line\nbreak', 'carriage\r\nreturn', 'back\\slash', '\ttab', ' nan ', 'é,"', "#", "''", 'NA', 'nan', '', None]
    df = spark.createDataFrame([(i, t, float("nan") if i == 3 else i / 3, [(i, t)] if i % 2 else None, t) for i, t in enumerate(texts)],
                               "id long, text string, x double, parts array<struct<n: int, t: string>>, `odd.name` string")
    df = df.withColumn("at", F.timestamp_micros(F.col("id") + 1_700_000_000_123_456))
    write_csv(df, scratch)
    back = {r.id: r for r in scan_csv(spark, scratch, df.schema, required=["id"]).collect()}
    for r in df.collect():
        text = r.text if r.text not in ("NA", "nan", "") else None
        assert (back[r.id].text, back[r.id].parts, back[r.id]["odd.name"], back[r.id]["at"]) == (text, r.parts, text, r["at"])
        assert back[r.id].x == (None if r.id == 3 else r.x)


def test_a_large_csv_copy_is_read_by_several_tasks(spark, scratch):
    rows = spark.range(250_000, numPartitions=1).withColumn("text", F.concat(F.lit("line\nbreak "), "id"))
    write_csv(rows, scratch)
    back = scan_csv(spark, scratch, rows.schema)
    assert len(back.inputFiles()) >= 3
    assert back.count() == 250_000 and back.exceptAll(rows).isEmpty()


def test_csv_without_a_needed_column_names_it(spark, odd, scratch):
    write_csv(read_table(spark, odd, "contracts_raw").drop("gsis_id", "college"), scratch)
    with pytest.raises(ValueError, match="gsis_id"):
        scan_csv(spark, scratch, RAW_SCHEMAS["contracts_raw"], REQUIRED_COLUMNS["contracts_raw"])


def test_stage_queries_store_all_columns_and_return_the_main_ones(spark, odd, scratch):
    rows = Q.build_player_stats(spark, odd, scratch)
    assert set(rows.columns) < set(stored(spark, scratch, "player_stats").columns)
    assert stored(spark, scratch, "player_stats").columns == list(PLAYER_STATS_COLUMNS)
    rows = Q.build_player_table(spark, odd, scratch)
    table = stored(spark, scratch, "merged_data")
    assert set(rows.columns) < set(table.columns)
    csv = scan_csv(spark, os.path.join(scratch, "merged_data.csv"), table.schema)
    assert csv.count() == table.count() and csv.columns == table.columns


@pytest.mark.parametrize("query, feed, bad, good", [
    (Q.contract_feed_validation, "contracts_raw", "contracts_quarantine", "contracts_valid"),
    (Q.stats_feed_validation, "seasonal_stats", "stats_quarantine", "stats_clean"),
])
def test_validation_splits_the_feed(spark, odd, scratch, query, feed, bad, good):
    reported = query(spark, odd, scratch)
    quarantine, clean = stored(spark, scratch, bad), stored(spark, scratch, good)
    assert reported.count() == quarantine.count() > 0
    assert quarantine.filter("reason is null").count() == 0
    raw = read_table(spark, odd, feed)
    both = quarantine.drop("reason").union(clean)
    assert both.count() == raw.count()
    assert both.exceptAll(raw).count() == 0


def test_broken_roster_rows_are_stored_with_their_reason(spark, odd, scratch):
    reported = Q.roster_feed_validation(spark, odd, scratch)
    quarantine = stored(spark, scratch, "rosters_quarantine")
    assert quarantine.filter("reason is not null").count() == reported.count() > 0


def test_feed_without_a_required_column_is_an_error(spark, odd, scratch):
    read_table(spark, odd, "contracts_raw").drop("apy").write.parquet(os.path.join(scratch, "contracts_raw.parquet"))
    with pytest.raises(ValueError, match="apy"):
        read_table(spark, scratch, "contracts_raw")


def test_roster_names_under_another_column_name(spark, odd, scratch):
    rosters = read_table(spark, odd, "rosters")
    rosters.withColumnRenamed("player_name", "full_name").write.parquet(os.path.join(scratch, "rosters.parquet"))
    read = read_table(spark, scratch, "rosters")
    assert read.columns == rosters.columns
    assert read.exceptAll(rosters).count() == 0


def test_new_file_in_a_subfolder_is_noticed(spark, odd, scratch):
    path = os.path.join(scratch, "contracts_raw.parquet")
    raw = read_table(spark, odd, "contracts_raw").withColumn("year", F.lit(1))
    raw.write.partitionBy("year").parquet(path)
    before, rows = feeds_version(spark, scratch), Q.contracts_table(spark, scratch).count()
    added = (raw.filter("is_active and position = 'QB' and try_cast(apy as double) > 0").limit(1)
             .withColumn("gsis_id", F.lit("00-new")).withColumn("apy", F.lit("5.0")))
    added.write.mode("append").partitionBy("year").parquet(path)
    assert feeds_version(spark, scratch) != before
    assert Q.contracts_table(spark, scratch).count() == rows + 1
